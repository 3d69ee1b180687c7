"""Partition layout helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before a CPU-heavy step, when the input has too few partitions.

    A large input already has at least as many splits as cores and is left
    alone (no shuffle).  A small table stored as one file would otherwise be
    parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(df: DataFrame, columns: Sequence[str], parts: int = 16) -> DataFrame:
    """The ``columns`` of all rows, dealt out to ``parts`` tasks for each part that the input is read in.

    Before a shuffle Spark sums up each part of the input in memory.  Where hardly any rows
    are equal, a task so holds its whole part, and parts grow with the table up to
    millions of rows.  Rows are dealt by a hash of everything they hold, so rows equal only in ``columns`` are spread.
    """
    dealt = df.select(*columns, F.xxhash64(*df.columns).alias("_deal"))
    return dealt.repartition(parts * max(1, df.rdd.getNumPartitions()), "_deal").select(*columns)
