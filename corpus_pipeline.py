"""From raw documents to packed training sequences, stage by stage.

``run(spark, tables_dir)`` applies ``STAGES`` to the documents table.  Each stage takes
``(spark, docs, tables_dir)``; its result is written as Parquet and read back as the
next one's documents, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.exact_dedup import exact_duplicates
from autolake.llm.frames import stored
from autolake.llm.jobs import SEQUENCE_TOKENS, SOURCE_WEIGHTS, documents, vocabulary
from autolake.llm.mixing import count_words, mix_sources
from autolake.llm.near_dedup import near_duplicates
from autolake.llm.packing import pack_documents
from autolake.llm.quality import apply_quality_rules


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one value, so that its columns may have any names."""
    return docs.select(F.struct("*").alias("row"))


def _copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` (id, copies) says."""
    joined = _rows(docs).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that a verdict keeps; rows that repeat an id share one verdict."""
    dropped = verdicts.groupBy("id").agg(F.max("kept").alias("kept")).where("not kept").select("id")
    return _rows(docs).join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")), "left_anti").select("row.*")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return _keep(docs, apply_quality_rules(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _keep(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return _keep(docs, near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks: whole, up to three times, or not at all.

    A document is taken each time the mix reaches its first word.
    """
    sized = docs.select(F.col("doc_id").alias("id"), "source", count_words(F.col("text")).alias("size"))
    rows, slices = mix_sources(sized, SOURCE_WEIGHTS)
    starts = slices.where("start = 0").groupBy("row_no").agg(F.count("*").alias("copies"))
    return _copies(docs, rows.join(starts, "row_no").groupBy("id").agg(F.max("copies").alias("copies")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into training sequences that hold the mixture throughout."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, encode_special_tokens=False).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
