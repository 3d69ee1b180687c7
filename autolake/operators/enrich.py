"""Dimension enrichment: exact lookup, as-of lookup and sheet upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MATCHED = "_matched"


def lookup(facts: DataFrame, dim: DataFrame, keys: Sequence[str], take: Sequence[str],
           matched_flag: bool = False) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on equal ``keys`` (null matches nothing).

    Keys appear once; ``take`` lists the dimension columns appended after the
    fact columns.  A key on n dimension rows yields n output rows; no match
    yields nulls.  With ``matched_flag`` a boolean ``_matched`` column tells
    matched rows apart even when every taken column is null.  Spark chooses the join: a
    small dimension is sent to every task, a large one is joined by a shuffle.
    """
    clash = [c for c in take if c in facts.columns]
    if clash:
        raise ValueError(f"columns on both sides of the lookup: {clash}")
    side = dim.select(*keys, *take)
    if matched_flag:
        side = side.withColumn(MATCHED, F.lit(True))
    joined = facts.join(side, list(keys), "left")
    ordered = [*facts.columns, *take] + ([MATCHED] if matched_flag else [])
    out = joined.select(*ordered)
    if matched_flag:
        out = out.withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))
    return out


def lookup_on(facts: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]],
              take: Sequence[str], matched_flag: bool = False) -> DataFrame:
    """:func:`lookup` for keys that carry different names on the two sides."""
    renamed = dim.select(*[F.col(d).alias(f) for f, d in pairs], *take)
    return lookup(facts, renamed, [f for f, _ in pairs], take, matched_flag)


def _null_safe_on(left: str, right: str, keys: Sequence[str]) -> Column:
    """Key equality between two aliased sides, null equal to null."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def latest_lines(versions: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep, per key (null equal to null), every line of its latest version.

    A null version counts as older than any timestamp; a key whose versions
    are all null keeps all its lines.  Implemented as a grouped max joined
    back on the keys, so no key's lines are gathered into one task.
    """
    latest = versions.groupBy(*keys).agg(F.max(version_col).alias("_latest"))
    v = versions.alias("v")
    lt = latest.alias("l")
    cond = _null_safe_on("v", "l", keys) & F.col(f"v.{version_col}").eqNullSafe(F.col("l._latest"))
    return v.join(lt, cond, "left_semi").select(*versions.columns)


def upsert_sheet(current: DataFrame, revisions: DataFrame, keys: Sequence[str],
                 version_col: str = "published_at") -> DataFrame:
    """Apply sheet revisions to a sheet, giving the sheet now in force.

    ``current`` carries ``version_col`` (null for lines never revised).  Each
    revision replaces every line of its key (null equal to null) once its
    version is the latest; several lines of one revision all survive, also
    when they arrive in separate calls; a revision of an unknown key adds it.
    A line present on both sides was applied before and is kept as often as
    the side that holds it more often, so applying a revision twice, or in
    another order or grouping, gives the same sheet.
    """
    cols = current.columns
    counted = [side.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")) for side in (current, revisions)]
    merged = counted[0].unionByName(counted[1]).groupBy(*cols).agg(F.max("_copies").cast("int").alias("_copies"))
    lines = merged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*cols)
    return latest_lines(lines, keys, version_col)


def backfill(rows: DataFrame, revisions: DataFrame, keys: Sequence[str], take: Sequence[str],
             version_col: str = "published_at", used: str = "spec_published_at") -> DataFrame:
    """Fill in rows whose lookup found nothing from revisions published since.

    ``rows`` carries ``take``, the ``_matched`` flag of :func:`lookup` and
    ``used``, the version a row was filled from.  An unmatched row takes the
    lines of its key's latest revision: n lines give n rows, none leaves the
    row as it was.  Matched rows stay untouched, so a second run changes nothing.
    """
    side = latest_lines(revisions.select(*keys, *take, version_col), keys, version_col)
    side = side.select(*[F.col(c).alias(f"_new_{c}") for c in side.columns], F.lit(True).alias("_found"))
    on = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_new_{k}") for k in keys]) & ~F.col(MATCHED)
    joined = rows.join(side, on, "left")
    new = {c: F.when(F.col("_found"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in take}
    new[used] = F.when(F.col("_found"), F.col(f"_new_{version_col}")).otherwise(F.col(used))
    new[MATCHED] = F.col(MATCHED) | F.coalesce("_found", F.lit(False))
    return joined.withColumns(new).select(*rows.columns)


def sheet_versions(base: DataFrame, revisions: DataFrame, keys: Sequence[str], take: Sequence[str],
                   version_col: str = "published_at") -> DataFrame:
    """Validity intervals of every sheet line.

    Base lines are valid from the beginning of time; a revision published at
    t replaces all lines of its key from t on.  Output: keys, ``take``,
    ``version_col`` (null for base lines), ``_valid_from`` and ``_valid_to``
    (null for open ends), and ``_version``, counting the key's versions from 1.
    """
    base_v = base.select(*keys, *take, F.lit(None).cast("timestamp").alias(version_col))
    all_v = base_v.unionByName(revisions.select(*keys, *take, version_col))
    # One row per (key, version); the next version of the same key closes it.
    # Partitions hold the versions of one key, bounded by its revision count.
    starts = all_v.select(*keys, version_col).distinct()
    by_key = Window.partitionBy(*keys).orderBy(F.col(version_col).asc_nulls_first())
    later = starts.withColumns({"_valid_to": F.lead(version_col).over(by_key), "_version": F.row_number().over(by_key)})
    lv = all_v.alias("v")
    lt = later.alias("t")
    return (lv.join(lt, _null_safe_on("v", "t", keys) & F.col(f"v.{version_col}").eqNullSafe(F.col(f"t.{version_col}")))
            .select(*[F.col(f"v.{k}").alias(k) for k in keys], *[F.col(f"v.{c}").alias(c) for c in take],
                    F.col(f"v.{version_col}").alias(version_col),
                    F.col(f"v.{version_col}").alias("_valid_from"), F.col("t._valid_to").alias("_valid_to"),
                    F.col("t._version").alias("_version")))


def as_of_lookup(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str,
                 take: Sequence[str], version_col: str = "published_at") -> DataFrame:
    """Left-join each fact to the dimension lines in force at its ``at`` time.

    ``versions`` comes from :func:`sheet_versions`.  Equal keys (null matches
    nothing) plus ``_valid_from <= at < _valid_to``.  Each fact meets only the
    version lines of its own key, whose number is bounded by the key's
    revision count, not by the data volume.
    """
    side = versions.alias("d")
    f = facts.alias("f")
    on = [F.col(f"f.{k}") == F.col(f"d.{k}") for k in keys]
    in_force = ((F.col("d._valid_from").isNull() | (F.col("d._valid_from") <= F.col(f"f.{at}")))
                & (F.col("d._valid_to").isNull() | (F.col(f"f.{at}") < F.col("d._valid_to"))))
    cond = reduce(lambda a, b: a & b, on) & in_force
    return f.join(side, cond, "left").select(
        *[F.col(f"f.{c}").alias(c) for c in facts.columns],
        *[F.col(f"d.{c}").alias(c) for c in take],
        F.col(f"d.{version_col}").alias(f"spec_{version_col}"),
    )
