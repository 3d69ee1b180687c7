"""The operators applied to the tables of a folder; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.byte_bpe import decode_ids, encode_texts
from autolake.llm.exact_dedup import exact_duplicates
from autolake.llm.line_dedup import remove_repeated_passages
from autolake.llm.mixing import count_words, mix_sources
from autolake.llm.near_dedup import near_duplicates
from autolake.llm.packing import pack_documents
from autolake.llm.phrases import mine_phrases
from autolake.llm.quality import apply_quality_rules
from autolake.llm.secrets import find_secrets
from autolake.llm.sharding import shard_rows
from autolake.llm.token_counts import count_tokens
from autolake.llm.toxicity import score_toxicity, train

SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = 24
SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, repeats counted."""
    sized = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "source", count_words(F.col("text")).alias("size"))
    rows, slices = mix_sources(sized, SOURCE_WEIGHTS)
    taken = slices.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_no", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text, with a digest of the text."""
    docs = documents(spark, tables_dir)
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact_duplicates(docs).withColumnRenamed("id", "doc_id").join(digests, "doc_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the group of near-identical documents it belongs to."""
    return near_duplicates(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of each document: counts, a digest of the plain ones and all positions."""
    found = find_secrets(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document after a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    pieces = pack_documents(documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, encode_special_tokens=False)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring instead of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document and its toxic sentences; a third of the labels is never learnt from."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source, with the counts behind it."""
    judged = apply_quality_rules(documents(spark, tables_dir))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of each document, to plan training budgets."""
    return count_tokens(documents(spark, tables_dir), vocabulary("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the multi-line passages that an earlier document already holds."""
    return remove_repeated_passages(documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of what these decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(documents(spark, tables_dir), ranks), ranks)
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(documents(spark, tables_dir))
