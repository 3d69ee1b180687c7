"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import stored


def _relink(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step, on links (high, low) with high > low."""
    both = links.select("high", "low").union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # Large star: every larger neighbour of a node is linked to the node's smallest neighbour.
    large = (links.join(least, F.col("low") == F.col("node"))
             .select("high", F.col("least").alias("low")).distinct())
    # Small star: every smaller neighbour, and the node itself, is linked to the smallest one.
    least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    small = large.join(least, F.col("high") == F.col("node"))
    return (small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
            .where("high > low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; loops, repeats and missing ends are ignored.
    Returns ``node`` and ``component`` for all nodes but each component's smallest.
    Every step only takes minima per node, so a node with very many links costs no
    more than its links, and the number of steps grows with the logarithm of the
    longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        links = stored(_relink(links), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
