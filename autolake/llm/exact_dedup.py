"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of everything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import MembershipFilter

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are equal byte for byte; of equal texts the largest id stays.

    Each pass works only on what the previous one could not tell apart: texts whose
    length occurs again get a hash of their beginning, and texts whose length and
    beginning occur again get a full digest.  No pass shuffles text.

    Returns one row for each input row: ``id``, ``keep_id`` (id that stays),
    ``group_size`` (rows with this text) and ``kept``.  A missing text equals the
    empty text.  Rows that repeat an id with the same text share one verdict.  Rows
    without an id stay only if no equal text has an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("length"))

    repeated = rows.groupBy("length").count().where("count > 1")
    begin = F.when(F.col("again"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)))
    rows = MembershipFilter(repeated, ["length"]).mark(rows, [F.col("length")], "again")
    rows = rows.select("id", "text", "length", begin.alias("begin"))

    repeated = rows.where("begin is not null").groupBy("length", "begin").count().where("count > 1")
    rows = MembershipFilter(repeated, ["length", "begin"]).mark(rows, [F.col("length"), F.col("begin")], "again")
    digest = F.when(F.col("again") & F.col("begin").isNotNull(), F.unhex(F.sha2("text", 256)))
    rows = rows.select("id", digest.alias("digest"))

    groups = (rows.where("digest is not null").groupBy("digest")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    # Rows without a digest match nothing; a key of their own keeps them apart in the join.
    key = F.coalesce("digest", F.unhex(F.hex(F.xxhash64("id", F.monotonically_increasing_id()))))
    keep = F.when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("id"))
    return rows.select("id", key.alias("digest")).join(groups, "digest", "left").select(
        "id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"))
