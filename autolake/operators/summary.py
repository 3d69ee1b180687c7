"""Grouped summaries: row counts plus rounded means, sorted for reading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.functions.columns import round_half_up, rounded_mean


@dataclass(frozen=True)
class Mean:
    """``output`` = mean of ``source`` rounded half away from zero to ``places``."""
    output: str
    source: str
    places: int


@dataclass(frozen=True)
class Summary:
    """A report: group keys, a row count, rounded means and a sort order.

    ``order`` lists ``(column, direction)`` with direction one of
    ``asc_nulls_first``, ``asc``, ``desc``; the group keys, ascending, are
    appended as the last sort keys so ties come out in a fixed order.
    """
    by: tuple[str, ...]
    means: tuple[Mean, ...]
    order: tuple[tuple[str, str], ...] = ()
    count_name: str = "n_veicoli"


def _sort_key(col: str, direction: str) -> Column:
    c = F.col(col)
    return {"asc_nulls_first": c.asc_nulls_first(), "asc": c.asc_nulls_first(),
            "desc": c.desc_nulls_last(), "desc_nulls_last": c.desc_nulls_last()}[direction]


def summarize(df: DataFrame, spec: Summary, sort: bool = True) -> DataFrame:
    """Group, count rows, take rounded means (nulls skipped) and sort.

    Counts include rows whose measures are null; an all-null group yields a
    null mean.  Aggregation is partial per task before the shuffle, so a hot
    group key costs one row per task, not one task for all its rows.
    """
    aggs = [F.count(F.lit(1)).alias(spec.count_name)]
    aggs += [rounded_mean(m.source, m.places).alias(m.output) for m in spec.means]
    out = df.groupBy(*spec.by).agg(*aggs)
    if sort:
        out = out.orderBy(*[_sort_key(c, d) for c, d in spec.order], *[F.col(k).asc_nulls_first() for k in spec.by])
    return out


def partial_sums(df: DataFrame, spec: Summary) -> DataFrame:
    """Mergeable partial aggregates of a summary: row count, sums and non-null counts.

    Partials of disjoint row sets add up; :func:`finish_partials` turns their
    total into the summary itself.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(spec.means):
        aggs += [F.sum(m.source).cast("double").alias(f"_sum_{i}"), F.count(m.source).alias(f"_cnt_{i}")]
    return df.groupBy(*spec.by).agg(*aggs)


def finish_partials(partials: DataFrame, spec: Summary, sort: bool = True) -> DataFrame:
    """Combine partial aggregates into the finished, rounded, sorted summary."""
    aggs = [F.sum("_rows").alias(spec.count_name)]
    for i, m in enumerate(spec.means):
        aggs.append(round_half_up(F.sum(f"_sum_{i}") / F.sum(f"_cnt_{i}"), m.places).alias(m.output))
    out = partials.groupBy(*spec.by).agg(*aggs)
    if sort:
        out = out.orderBy(*[_sort_key(c, d) for c, d in spec.order], *[F.col(k).asc_nulls_first() for k in spec.by])
    return out


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """The table's row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sorted_listing(df: DataFrame, key: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The whole table ordered by ``key`` ascending, nulls first.

    Extra ``tie_breakers`` let the range partitioner split a key that holds
    a large share of all rows across several tasks.
    """
    return df.orderBy(F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breakers])


def order_report(df: DataFrame, spec: Summary) -> DataFrame:
    """Apply a summary's sort to a stored copy of it (a table read promises no order)."""
    return df.orderBy(*[_sort_key(c, d) for c, d in spec.order], *[F.col(k).asc_nulls_first() for k in spec.by])
