"""Tables with one row per key give the same content however their batches fall; merged silver files keep every row."""

import random

import pytest
from pyspark.sql import functions as F

from autolake.operators.quality import Rule
from autolake.plans.jobs import current_state_table, first_copies, vehicle_records
from autolake.sources.lake import Lake
from autolake.streaming.stage import MicroBatchStage


def lake_in(spark, folder) -> Lake:
    return Lake(spark, f"{folder}/lake", "t_" + folder.rsplit("-", 1)[-1])


def test_latest_record_goes_by_writing_day(spark, scratch):
    table = current_state_table(lake_in(spark, scratch))
    late = ("landing/v/2026/05/02/a.json", "2026-05-20 10:00:00")
    rows = [(1, "red", *late, 1), (1, "blue", "landing/v/2026/05/03/a.json", "2026-05-03 10:00:00", 1), (1, "new", "landing/v/2026/05/03/a.json", "2026-05-03 10:00:00", 2),
            (2, None, *late, 7), (2, "old", "landing/v/2026/04/30/a.json", "2026-06-30 10:00:00", 9), (3, "x", "loose.json", "2026-05-20 10:00:00", 1)]
    for i in range(0, 6, 2):
        table.take(spark.createDataFrame(rows[i:i + 2], "id long, colore string, source_file string, t string, line_no int").select("id", "colore", "source_file", F.to_timestamp("t").alias("landed_at"), "line_no"), i)
    assert {r.id: (r.colore, r.line_no) for r in table.read().collect()} == {1: ("new", 2), 2: (None, 7), 3: ("x", 1)}


def test_copies_are_known_after_a_restart(spark, scratch, data_dir):
    readings = spark.read.parquet(f"{data_dir}/odd/vehicle_readings.parquet")
    halves = [readings.where(F.col("landed_at") >= "2026-06-01"), readings.where(F.col("landed_at") < "2026-06-01")]  # the later half arrives first
    lake = lake_in(spark, scratch)
    for half in halves:
        half.repartition(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(readings.schema).parquet(f"{scratch}/in")
        got = first_copies(lake, stream, f"{scratch}/checkpoint").collect()
    first = {}
    for r in readings.collect():
        place = (r.landed_at, r.source_file)
        key = tuple(r[c] for c in got[0].asDict() if c not in ("source_file", "landed_at"))
        first[key] = min(first.get(key, place), place)
    assert len(got) == len(first) and {tuple(r)[:12]: (r.landed_at, r.source_file) for r in got} == first


def test_merging_files_keeps_all_rows_and_the_stream_goes_on(spark, scratch):
    lake = lake_in(spark, scratch)
    stage = MicroBatchStage(spark, f"{scratch}/stage", lambda b: b, [Rule("known", "id IS NOT NULL")], lake=lake, table_name="rows_of_stage")
    for number in range(9):
        batch = spark.range(number * 10, number * 10 + 10, numPartitions=3)
        stage.process(batch.withColumn("extra", F.lit(1)) if number > 6 else batch, number)
        if number in (3, 4, 7):
            small, rows = len(lake.read("rows_of_stage_parts").inputFiles()), sorted(map(tuple, stage.rows().collect()), key=str)
            stage.compact_rows()
            assert sorted(map(tuple, stage.rows().collect()), key=str) == rows
            merged = lake.read("rows_of_stage_merged")  # holds all rows by now, in fewer files
            assert merged.count() == len(rows) and len(merged.inputFiles()) < small
        assert sorted(r.id for r in stage.rows().collect()) == list(range(number * 10 + 10))
    assert stage.rows().where("extra = 1").count() == 20 and stage.rows().where("ingested_at is null").count() == 0


def test_lines_are_parsed_once(spark):
    """The filter on the vehicle's id works on the parsed field; in its place before the parsing it would parse each line again."""
    lines = spark.range(3).selectExpr("'f' AS source_file", "int(id) AS line_no", "current_timestamp() AS landed_at",
                                      """if(id = 1, '{"marca": "A"}', concat('{"id": ', id, '}')) AS line""")
    records = vehicle_records(lines)
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "variant_get" in step]
    assert sorted(r.id for r in records.collect()) == [0, 2]
