"""DataFrame helpers that keep their cost even when one key holds most rows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.session import new_run_folder

_BITMAP_BITS = 32768  # bits of one value of bitmap_construct_agg
WORD = r"[^\x20\x09-\x0D]+"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and return a frame that reads them back.

    This cuts the lineage in a way that survives lost executors, and fixes values
    such as generated row numbers.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def uniform(*cols: Column | str) -> Column:
    """A number in [0, 1) that looks random but depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def running_total(rows: DataFrame, group: list[str], spread: str, order: list[str], value: str,
                  into: str, n_rows: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``spread`` (a number in [0, 1), roughly evenly filled), then
    by ``order``.  Each group is cut by ``spread`` into about sqrt(n_rows) ranges
    that are summed, offset and then numbered separately, so neither a group with
    most rows nor a single group for all rows ends up in one task.  ``rows`` is read
    twice and must give the same rows each time; group columns must not be null.
    """
    ranges = max(1, isqrt(n_rows))
    cut = rows.withColumn("_range", F.least(F.floor(F.col(spread) * ranges), F.lit(ranges - 1)).cast("int"))
    earlier = (Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*group, "_range").agg(F.sum(value).alias("_sum")).select(
        *group, "_range",
        F.coalesce(F.sum("_sum").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(*earlier)),
                   F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_range").orderBy(spread, *order).rowsBetween(*earlier)
    total = F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return cut.join(offsets, [*group, "_range"]).withColumn(into, total.cast("long")).drop("_range", "_offset")


def lookup(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Left-join ``table``, which holds each key once, to ``rows``, however uneven its keys are.

    Keys that hold over a thousandth of the rows are fewer than a thousand, so their part of
    the table is broadcast and their rows stay where they are; only the others are shuffled.
    ``rows`` is read three times and should be stored; key columns must not be null.
    """
    share = rows.count() / 1000
    heavy = rows.groupBy(*key).count().where(F.col("count") > share).select(*key, F.lit(True).alias("_heavy"))
    marked = rows.join(F.broadcast(heavy), key, "left")
    few = table.join(F.broadcast(heavy.drop("_heavy")), key, "left_semi")
    return (marked.where("_heavy").drop("_heavy").join(F.broadcast(few), key, "left")
            .unionByName(marked.where("_heavy is null").drop("_heavy").join(table, key, "left")))


class MembershipFilter:
    """A bit set over hashed keys: ``may_hold`` is true for every member and for few others.

    It lets a scan skip work for rows that cannot matter without shuffling them.  The
    set has a fixed size (``bits`` / 8 bytes, 4 MB by default) however many keys there
    are, so it can always be broadcast; an overfull set only skips less.
    """

    def __init__(self, keys: DataFrame, key: list[str], bits: int = 1 << 25):
        self.bits = bits
        slots = keys.select(self._slot(*[F.col(k) for k in key]).alias("slot"))
        self.parts = F.broadcast(
            slots.groupBy((F.col("slot") / _BITMAP_BITS).cast("int").alias("_part"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("_bitmap")))

    def _slot(self, *key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.bits))

    def mark(self, rows: DataFrame, key: list[Column], into: str) -> DataFrame:
        """Add the boolean column ``into``: whether the row's key may be a member."""
        slot = self._slot(*key)
        marked = rows.join(self.parts, (slot / _BITMAP_BITS).cast("int") == F.col("_part"), "left")
        byte = F.substring("_bitmap", ((slot % _BITMAP_BITS) / 8).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        bit = F.getbit(value, (slot % 8).cast("int")) == 1
        return marked.withColumn(into, F.coalesce(bit, F.lit(False))).drop("_part", "_bitmap")
