"""The stages together, on a folder of tables."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from autolake.llm.frames import stored
from autolake.llm.jobs import SOURCE_WEIGHTS
from autolake.llm.mixing import count_words, source_targets


def test_stages_follow_each_other(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if name != STAGES[-1][0]:
            assert docs.columns == columns
        if name in ("exact dedup", "near dedup"):
            assert docs.select("text").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and "ids" in docs.columns


def test_stages_on_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).limit(0)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.count() == 0


def test_stages_and_mix_with_extra_columns(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["id", "copies", "copy", "label", "of_id", "row", "kept", "size"]
    wide = docs.select("*", *[F.lit("extra").alias(c) for c in names])
    for name, stage in STAGES[:-1]:
        before, wide = wide, stored(stage(spark, wide, folder), "stage")
        assert wide.columns == before.columns and wide.where("copies <> 'extra'").count() == 0
    assert stored(STAGES[-1][1](spark, wide, folder), "stage").count() > 0
    sizes = before.groupBy("source").agg(F.sum(count_words(F.col("text"))).alias("source_size"))
    targets = {r.source: r.target for r in source_targets(sizes, SOURCE_WEIGHTS).collect()}
    taken = {r.source: r.n for r in wide.groupBy("source").agg(F.sum(count_words(F.col("text"))).alias("n")).collect()}
    longest = before.agg(F.max(count_words(F.col("text")))).first()[0]  # documents are taken whole
    assert all(abs(taken.get(s, 0) - t) <= longest + 1024 for s, t in targets.items())
