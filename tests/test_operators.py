"""Generic operators on small made-up inputs, including nulls and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from autolake.functions.columns import band, classify, equals_flag, json_object, typed_field
from autolake.operators.enrich import lookup, sheet_versions, as_of_lookup, upsert_sheet
from autolake.operators.quality import Rule, keep_valid, rule_metrics

KEYS = ["id", "marca", "modello"]


def test_lookup_keeps_unmatched_and_multiplies(spark):
    facts = spark.createDataFrame([(1, "a", "m"), (2, "b", None), (None, "c", "x")], "id bigint, marca string, modello string")
    dim = spark.createDataFrame([(1, "a", "m", 10.0), (1, "a", "m", 11.0), (2, "b", None, 5.0), (None, "c", "x", 1.0)],
                                "id bigint, marca string, modello string, p double")
    rows = sorted((r["id"] or 0, r["p"] or 0, r["_matched"]) for r in lookup(facts, dim, KEYS, ["p"], True).collect())
    assert rows == [(0, 0, False), (1, 10.0, True), (1, 11.0, True), (2, 0, False)]


def test_classify_first_rule_wins_and_null_falls_through(spark):
    df = spark.createDataFrame([(None,), (1,), (5,)], "x int")
    rules = [("small", "x < 3"), ("any", "x IS NOT NULL")]
    assert [r[0] for r in df.select(classify(rules, "none")).collect()] == ["none", "small", "any"]


def test_band_bounds_inclusive_and_null(spark):
    df = spark.createDataFrame([(100.0,), (100.5,), (200.0,), (200.1,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(band("p", [100, 200], ["L", "M"], "V")).collect()]
    assert got == ["L", "M", "M", "V", "V", "V"]
    labelled = [r[0] for r in df.select(band("p", [100, 200], ["L", "M"], "V", null_label="?")).collect()]
    assert labelled[4] == "?"


def test_equals_flag_never_null(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (0.4,), (None,)], "c double")
    assert [r[0] for r in df.select(equals_flag("c", 0.0)).collect()] == [True, True, False, False]


def test_lenient_typing(spark):
    # Made-up landing lines covering every way a number can arrive.
    lines = ['{"id": "12", "v": "0.0"}', '{"id": 12.0, "v": "n/a"}', '{"id": "unknown", "v": 1e2}',
             '{"id": 12.5, "v": " 4"}', '{"id": 7', '[{"id": 1}]', '5', '{"id": 1} trailing']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(json_object("line").alias("o"))
    got = [(r[0], r[1]) for r in df.select(typed_field("o", "id", "bigint"),
                                            typed_field("o", "v", "double")).collect()]
    assert got == [(12, 0.0), (12, None), (None, 100.0), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_rules_null_predicate_fails(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, None)], "id int, marca string")
    rules = [Rule("id ok", "id IS NOT NULL"), Rule("maybe", "id > 0")]
    assert keep_valid(df, rules).count() == 1
    m = {r["rule_name"]: (r["n_failed"], r["n_dropped"]) for r in rule_metrics(df, rules).collect()}
    assert m == {"id ok": (2, 2), "maybe": (2, 2)}


def _ts(day):
    return dt.datetime(2026, 3, day)


def test_upsert_latest_revision_wins_idempotent_and_order_free(spark):
    sheet = spark.createDataFrame([(1, "a", "m", 1.0, None), (1, "a", "m", 2.0, None), (2, "b", None, 3.0, None)],
                                  "id bigint, marca string, modello string, p double, published_at timestamp")
    rev = spark.createDataFrame([(1, "a", "m", 10.0, _ts(2)), (1, "a", "m", 11.0, _ts(5)), (1, "a", "m", 12.0, _ts(5)),
                                 (2, "b", None, 30.0, _ts(1)), (3, "c", "z", 7.0, _ts(3))],
                                "id bigint, marca string, modello string, p double, published_at timestamp")
    once = upsert_sheet(sheet, rev, KEYS)
    want = [(1, 11.0), (1, 12.0), (2, 30.0), (3, 7.0)]
    assert sorted((r["id"], r["p"]) for r in once.collect()) == want
    twice = upsert_sheet(once, rev, KEYS)
    assert sorted((r["id"], r["p"]) for r in twice.collect()) == want
    step = upsert_sheet(upsert_sheet(sheet, rev.where("published_at > '2026-03-02'"), KEYS),
                        rev.where("published_at <= '2026-03-02'"), KEYS)
    assert sorted((r["id"], r["p"]) for r in step.collect()) == want


def test_as_of_lookup_uses_sheet_in_force(spark):
    base = spark.createDataFrame([(1, "a", "m", 1.0)], "id bigint, marca string, modello string, p double")
    rev = spark.createDataFrame([(1, "a", "m", 2.0, _ts(5)), (1, "a", "m", 3.0, _ts(9)), (1, "a", "m", 4.0, _ts(9))],
                                "id bigint, marca string, modello string, p double, published_at timestamp")
    facts = spark.createDataFrame([(1, "a", "m", _ts(1)), (1, "a", "m", _ts(5)), (1, "a", "m", _ts(10)),
                                   (2, "a", "m", _ts(10))], "id bigint, marca string, modello string, at timestamp")
    got = sorted((r["at"].day, r["p"] or 0) for r in
                 as_of_lookup(facts, sheet_versions(base, rev, KEYS, ["p"]), KEYS, "at", ["p"]).collect())
    assert got == [(1, 1.0), (5, 2.0), (10, 0), (10, 3.0), (10, 4.0)]


def test_late_files_ignores_paths_without_a_date(spark):
    from autolake.plans.audits import late_files
    # Made-up landing file names, some without a year/month/day folder.
    rows = [("landing/vehicles/2026/03/02/a.json", 1, "x", dt.datetime(2026, 3, 4, 23, 59)),
            ("landing/vehicles/2026/03/02/a.json", 2, "", dt.datetime(2026, 3, 4, 23, 59)),
            ("b.json", 1, "x", dt.datetime(2026, 3, 9)),
            ("x/2026/13/40/c.json", 1, "x", dt.datetime(2026, 3, 9)),
            ("landing/vehicles/2026/03/05/d.json", 1, "x", dt.datetime(2026, 3, 5, 1))]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    got = [(r["file_name"], r["days_late"], r["n_lines"]) for r in late_files(df).collect()]
    assert got == [("landing/vehicles/2026/03/02/a.json", 2, 2)]


def test_spread_only_when_too_few_partitions(spark):
    from autolake.operators.layout import spread
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
