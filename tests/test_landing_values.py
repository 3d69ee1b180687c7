"""Values that typed columns lose, inferred sheet columns, and what producers delivered."""

import datetime as dt

from pyspark.sql import functions as F

from autolake.plans.audits import producer_report
from autolake.plans.vehicles import READING_FIELDS
from autolake.sources.landing import rescued_values
from autolake.sources.sheet import infer_types, load_inferred

# Made-up records: odd keys, nested values and numbers as text.
LINES = {
    1: ('{"id": 7, "marca": 5, "autonomia_km": "1e2", "colore": null}', {}),
    2: ('{"id": "7.5", "autonomia_km": "n/a", "ID": 1.50, "velocita_max_kmh": true}', {"id": "7.5", "autonomia_km": "n/a", "ID": "1.50", "velocita_max_kmh": "true"}),
    3: (' { "id" : 12.0 , "x.y\'z`" : {"b": 1,  "a" : [1.0, "}"]}, "" : "t\\u00e9\\n\\"q\\"", "gone": null, "id ": [] } ', {"x.y'z`": '{"b": 1,  "a" : [1.0, "}"]}', "": 'té\n"q"', "id ": "[]"}),
    4: ('{"id": 99999999999999999999999, "emissioni_co2_gkm": ""}', {"id": "99999999999999999999999", "emissioni_co2_gkm": ""}),
    5: ('[{"new": 1}]', {}), 6: ('{"new": 1} x', {}), 7: ("{}", {}), 8: ("", {}),
}


def test_lost_values_are_kept_as_written(spark):
    lines = spark.createDataFrame([("f", n, line) for n, (line, _) in LINES.items()], "source_file string, line_no int, line string")
    got = {n: {} for n in LINES}
    for r in rescued_values(lines, READING_FIELDS).collect():
        assert r.field not in got[r.line_no]
        got[r.line_no][r.field] = r.value
    assert got == {n: lost for n, (_, lost) in LINES.items()}


def test_one_word_makes_a_column_text(spark, scratch):
    rows = [("1", "1", "2026-05-01T10:00:00Z", "", "9223372036854775808", "-3"), ("", "2.50", "2026-05-01", "", "1", "a, \"b\"\nc"), ("+7", "1e3", "", "", "", "4")]
    names = ["whole", "part.ly", "when", "empty", "too big", "word"]
    sheet = spark.createDataFrame(rows, " string, ".join(f"`{n}`" for n in names) + " string")
    sheet.repartition(3).write.option("header", True).option("escape", '"').csv(f"{scratch}/sheet")
    types = infer_types(spark, f"{scratch}/sheet")
    assert [tuple(r) for r in types.orderBy("position").collect()] == [
        (1, "whole", "BIGINT", 2), (2, "part.ly", "DOUBLE", 3), (3, "when", "TIMESTAMP", 2), (4, "empty", "STRING", 0), (5, "too big", "DOUBLE", 2), (6, "word", "STRING", 3)]
    loaded = load_inferred(spark, f"{scratch}/sheet", types)
    assert [t for _, t in loaded.dtypes] == ["bigint", "double", "timestamp", "string", "double", "string"]
    assert {r.whole for r in loaded.collect()} == {1, None, 7} and {r.word for r in loaded.collect()} == {r[5] for r in rows}


def test_skipped_files_show_up(spark):
    day = [dt.datetime(2026, 5, d) for d in range(1, 8)]
    listing = spark.createDataFrame([("a", 1, 30, day[0]), ("b", 1, 20, day[1]), ("c", None, 0, day[2]), ("d", None, None, day[3]), ("e", 2, 5, day[4])],
                                    "file_name string, producer_id long, size_bytes long, landed_at timestamp")
    folder = spark.createDataFrame([("a", '{"id": 1}'), ("a", "{"), ("b", '{"id": 1}'), ("b", "x"), ("d", '{"id": 2}'), ("e", "  ")], "source_file string, line string")
    bronze = folder.where(~F.col("source_file").isin("b", "e")).withColumnRenamed("line", "raw_line")
    got = {r.producer_id: tuple(r)[1:6] for r in producer_report(listing, bronze, folder).collect()}
    assert got == {1: (2, 50, 2, 1, 1), None: (2, 0, 1, 0, 0), 2: (1, 5, 0, 0, 0)}
