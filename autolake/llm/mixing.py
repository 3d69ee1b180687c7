"""Mix sources to target weights with a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.llm.frames import WORD, running_total, stored, uniform

BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
_CELLS = 4096  # cells of [0, 1) by which schedule points find their source


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: float = 3.0) -> DataFrame:
    """Split the total size over the sources by weight, with no source above its limit.

    ``sizes`` has ``source`` and ``source_size``.  Sources take the weights in turn, in
    code-point order with the missing source last.  A target stops at ``most_repeats``
    times its source's size; what it cannot take goes to the others by weight.  In order
    of limit over weight, each source is either at its limit or takes its share of what
    the limits before it left.  Adds ``source_no``, ``source_weight`` and ``target``.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sizes.withColumn("source_no", F.row_number().over(everything) - 1)
    numbered = numbered.withColumn("source_weight", cycle[F.col("source_no") % len(weights)])
    limit = most_repeats * F.col("source_size")
    by_ratio = Window.orderBy(limit / F.col("source_weight"), "source_no")
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("source_weight").over(rest))
    held = numbered.withColumn("level", level).withColumn("at_limit", limit <= F.col("level") * F.col("source_weight"))
    # The first source below its limit sets the level for all that follow.
    common = F.min(F.when(~F.col("at_limit"), F.struct((limit / F.col("source_weight")).alias("r"), "source_no", "level"))).over(Window.partitionBy())
    target = F.when(F.col("at_limit"), limit).otherwise(common["level"] * F.col("source_weight"))
    return held.withColumn("target", target).drop("level", "at_limit")


def _schedule(quotas: DataFrame, n_slots: int) -> DataFrame:
    """Deal the mix's slots to the sources: slot k goes where the k-th golden-ratio point falls.

    Points fall into the sources' shares of [0, 1) almost evenly over any stretch of
    the mix.  Each source's slots are ranked; ranks beyond its quota are dropped and
    missing ones are added at the end, so every source gets exactly its quota.
    """
    shares = quotas.select("source_no", "quota",
                           (F.sum("quota").over(Window.orderBy("source_no")) / n_slots).alias("high"))
    shares = shares.withColumn("low", F.col("high") - F.col("quota") / n_slots).where("quota > 0")
    cells = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS).cast("int"), F.floor(F.col("high") * _CELLS).cast("int"))).alias("cell"))
    spark = quotas.sparkSession
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1.0).alias("point"))
    dealt = (slots.withColumn("cell", F.floor(F.col("point") * _CELLS).cast("int")).join(cells, "cell")
             .where("point >= low and point < high")
             .select("slot", "source_no", (F.col("slot") / n_slots).alias("progress"), F.lit(1).alias("one")))
    dealt = stored(dealt, "slots")
    ranked = running_total(dealt, ["source_no"], "progress", ["slot"], "one", "rank", n_slots)
    counts = dealt.groupBy("source_no").agg(F.count("*").alias("dealt"))
    missing = (quotas.join(counts, "source_no", "left").where("quota > coalesce(dealt, 0)")
               .select("source_no", F.explode(F.sequence(F.coalesce("dealt", F.lit(0)), F.col("quota") - 1)).alias("rank")))
    fitting = ranked.join(quotas.select("source_no", "quota"), "source_no").where("rank < quota")
    last = F.lit(n_slots) + F.col("rank")
    return fitting.select("source_no", "rank", "slot").union(missing.select("source_no", "rank", last.alias("slot")))


def mix_sources(sized: DataFrame, weights: list[int], most_repeats: float = 3.0,
                block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Build a mix of all sources in which each source holds its target number of words.

    ``sized`` has ``id``, ``source`` and ``size`` (words).  Each source's documents are
    shuffled into one stream of words that repeats as often as its target needs, and the
    stream is cut into equal blocks.  The schedule says which source gives the next block.

    Returns ``(documents, slices)``.  ``documents`` has one row for each input row with
    ``row_no``, ``id``, ``size``, ``source``, ``source_size`` and ``target``.  ``slices`` lists the mix:
    ``slot`` (position of the block), ``row_no``, ``start`` and ``words`` (the part of the
    document, in words).  The same input gives the same mix.  Documents without words,
    and an empty table, give no slices.  Repeated rows are separate documents.
    """
    sized = stored(sized.select("id", "source", "size", uniform(F.lit(seed), "id", "size").alias("spread"))
                   .withColumn("row_no", F.monotonically_increasing_id()), "sized")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
                     .withColumn("words", F.round("target").cast("long"))
                     .withColumn("quota", F.ceil(F.col("words") / block_words)), "targets")
    n_rows = sized.count()
    n_slots = max(1, targets.agg(F.sum("quota")).first()[0] or 0)
    renamed = targets.withColumnRenamed("source", "of_source")
    documents = sized.join(renamed, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    placed = stored(running_total(documents, ["source_no"], "spread", ["id", "row_no"], "size", "position", n_rows), "placed")

    # Each pass over the stream puts a document at another position of the mix.
    passes = F.sequence(F.lit(0), F.ceil(F.col("words") / F.col("source_size")).cast("int"))
    shown = (placed.where("size > 0 and words > 0")
             .select("source_no", "row_no", "size", "words", "position", "source_size", F.explode(passes).alias("pass"))
             .withColumn("from", F.col("position") + F.col("pass") * F.col("source_size"))
             .withColumn("to", F.least(F.col("from") + F.col("size"), "words")).where("from < to"))
    blocks = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))
    parts = shown.withColumn("rank", F.explode(blocks))
    begin = F.greatest("from", F.col("rank") * block_words)
    parts = parts.select("source_no", "rank", "row_no", (begin - F.col("from")).alias("start"),
                         (F.least("to", (F.col("rank") + 1) * block_words) - begin).alias("words"))
    slices = parts.join(_schedule(targets.select("source_no", "quota"), n_slots), ["source_no", "rank"])
    return placed.select("row_no", "id", "size", "source", "source_size", "target"), slices.select("slot", "row_no", "start", "words")


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
