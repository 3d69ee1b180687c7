"""Landing ingest and the micro-batch stage on small made-up files."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from autolake.operators.summary import summarize
from autolake.plans import vehicles as V
from autolake.sources.landing import pack_files, stream_landing
from autolake.streaming.stage import MicroBatchStage


def _write(folder, name, lines, trailing_newline=True):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if trailing_newline else ""))
    time.sleep(0.01)


def _rec(i, **extra):
    # Made-up vehicle record.
    return json.dumps({"id": i, "marca": "Aster", "modello": f"M{i}", "consumo_misto_wltp_l100km": 5.0,
                       "emissioni_co2_gkm": 120, **extra})


def test_a_micro_batch_of_packs_keeps_several_tasks_busy(spark, scratch):
    files = spark.range(0, 1000, 1, 1).selectExpr("concat(id, '.json') AS source_file", "current_timestamp() AS landed_at", "'{}' AS value")
    pack_files(files, f"{scratch}/packs")
    seen = []
    (stream_landing(spark, f"{scratch}/packs", 1000, packed=True).writeStream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True)
     .foreachBatch(lambda batch, _: seen.append((batch.count(), batch.rdd.getNumPartitions()))).start().awaitTermination())
    assert seen == [(1000, 4)]


class StopsBeforeCommit(MicroBatchStage):
    def _commit(self, batch_id, attempt, totals):
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")
        super()._commit(batch_id, attempt, totals)


class StopsAfterCommit(MicroBatchStage):
    def _commit(self, batch_id, attempt, totals):
        super()._commit(batch_id, attempt, totals)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")


def _stage(spark, root, specs, kind=MicroBatchStage, lake=None, compact_every=100):
    return kind(spark, root, lambda b: V.checked_rows(b, specs), V.SILVER_RULES, V.STAMP,
                           summaries=V.GOLD_REPORTS if lake else None, lake=lake,
                           descriptions=V.DESCRIPTIONS,
                           table_name=V.SILVER if lake else None, compact_every=compact_every)


def _readings_folder(spark, scratch, n_files=3):
    folder = f"{scratch}/readings"
    base = spark.createDataFrame(
        [(i, "Aster" if i % 4 else None, f"M{i % 3}", 5.0 + i % 2, float(i % 5 == 0) * 0.0 + 100, str(i))
         for i in range(30)],
        "id bigint, marca string, modello string, consumo_misto_wltp_l100km double, emissioni_co2_gkm double, "
        "source_file string")
    for k in range(n_files):
        base.where(F.col("id") % n_files == k).coalesce(1).write.mode("append").parquet(folder)
    return folder, base


def _specs(spark):
    return spark.createDataFrame([(i, "Aster", f"M{i % 3}", 90.0 + 10 * i, 1000.0) for i in range(0, 30, 2)],
                                 "id bigint, marca string, modello string, potenza_cv double, prezzo_base_eur double")


@pytest.mark.parametrize("kind", [StopsBeforeCommit, StopsAfterCommit])
def test_stage_exactly_once_after_crash(spark, scratch, kind):
    from pyspark.errors import StreamingQueryException
    folder, base = _readings_folder(spark, scratch)
    specs = _specs(spark)
    def stream():
        return spark.readStream.schema(base.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    with pytest.raises(StreamingQueryException):
        _stage(spark, f"{scratch}/silver", specs, kind).drain(stream(), f"{scratch}/ck")
    stage = _stage(spark, f"{scratch}/silver", specs)
    stage.drain(stream(), f"{scratch}/ck")
    expected = V.silver(V.with_reading_fields(base), specs).drop(V.STAMP)
    got = stage.rows().drop(V.STAMP)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.select(*got.columns).collect()), key=str)
    m = {r["rule_name"]: (r["n_checked"], r["n_failed"], r["n_passed"]) for r in stage.metrics().collect()}
    assert m["marca valida"] == (30, 8, 22) and m["id_valido"] == (30, 0, 22)
    assert stage.metrics(per_batch=True).select("batch_id").distinct().count() == 3


def test_stage_gold_equals_batch_report(spark, scratch):
    from autolake.sources.lake import Lake
    folder, base = _readings_folder(spark, scratch)
    specs = _specs(spark)
    lake = Lake(spark, f"{scratch}/lake", database="stream_gold_test")
    stage = _stage(spark, f"{scratch}/silver", specs, lake=lake, compact_every=2)
    stage.drain(spark.readStream.schema(base.schema).option("maxFilesPerTrigger", 1).parquet(folder), f"{scratch}/ck")
    batch = summarize(V.silver(V.with_reading_fields(base), specs), V.BY_BRAND).collect()
    assert [tuple(r) for r in lake.read(V.GOLD_BRAND).collect()] == [tuple(r) for r in batch]
    assert lake.read(V.SILVER).count() == stage.rows().count() == 22
    assert stage._latest_compaction(V.GOLD_BRAND)["upto"] == 1
    assert "Join" not in stage.gold(V.GOLD_BRAND)._jdf.queryExecution().executedPlan().toString()
    assert lake.description(V.SILVER) == V.DESCRIPTIONS[V.SILVER]
