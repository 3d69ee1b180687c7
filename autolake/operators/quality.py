"""Named row rules: the quality gate and its counts.

A rule is a name plus an SQL boolean predicate; a row passes a rule when
the predicate is true (false and null both fail).  Rule names are data and
may contain spaces.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A rules table is configuration; more rows than this means it is not one.
MAX_RULES = 1000


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def rules_from_table(rules: DataFrame, target_table: str, action: str = "drop") -> list[Rule]:
    """Read the rules for one table and action from a rules table.

    The table holds ``rule_name, predicate, action, target_table``; the few
    matching rows become Spark expressions on the driver.
    """
    rows = (rules.where((F.col("target_table") == target_table) & (F.col("action") == action))
            .select("rule_name", "predicate").orderBy("rule_name").limit(MAX_RULES + 1).collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules for {target_table}")
    return [Rule(r["rule_name"], r["predicate"]) for r in rows]


def all_pass(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passes() for r in rules], F.lit(True))


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for which every rule holds; columns unchanged."""
    return df.where(all_pass(rules)) if rules else df


def rejected(df: DataFrame, rules: Sequence[Rule], into: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, with the sorted names of the rules each one fails."""
    failed = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]).cast("array<string>")
    return df.withColumn(into, F.array_sort(F.array_compact(failed))).where(F.size(into) > 0)


def count_columns(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates of one pass: checked, passed, dropped and failures per rule."""
    cols = [F.count(F.lit(1)).alias("n_checked"),
            F.count_if(all_pass(rules)).alias("n_passed")]
    cols += [F.count_if(~r.passes()).alias(f"_fail_{i}") for i, r in enumerate(rules)]
    return cols


def metrics_rows(spark: SparkSession, rules: Sequence[Rule], totals: dict) -> DataFrame:
    """Turn one set of totals (from an aggregate or an observation) into rule rows."""
    n_checked = int(totals["n_checked"])
    n_passed = int(totals["n_passed"])
    data = [(r.name, n_checked, int(totals[f"_fail_{i}"]), n_passed, n_checked - n_passed)
            for i, r in enumerate(rules)]
    return spark.createDataFrame(data, METRICS_SCHEMA)


METRICS_SCHEMA = "rule_name string, n_checked bigint, n_failed bigint, n_passed bigint, n_dropped bigint"


def rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-rule counts as a distributed aggregate (one pass, partial aggregation).

    One row per rule: n_checked, n_failed, n_passed (failing no rule) and
    n_dropped (failing at least one).  A row failing two rules counts for
    both rules but is dropped once.
    """
    totals = df.agg(*count_columns(rules))
    names = F.array(*[F.struct(F.lit(r.name).alias("rule_name"), F.col(f"_fail_{i}").alias("n_failed"))
                      for i, r in enumerate(rules)])
    return (totals.select("n_checked", "n_passed", F.inline(names))
            .select("rule_name", "n_checked", "n_failed", "n_passed",
                    (F.col("n_checked") - F.col("n_passed")).alias("n_dropped")))
