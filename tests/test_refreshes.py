"""Refreshes that readers see whole, sheet revisions in any grouping, and rejected rows, on small made-up tables."""

import threading
from datetime import datetime

from pyspark.sql import functions as F

from autolake.operators.enrich import upsert_sheet
from autolake.operators.quality import Rule, rejected
from autolake.plans import audits as A
from autolake.plans import jobs as J
from autolake.plans import vehicles as V
from autolake.sources.lake import Lake

SHEET = "id bigint, marca string, modello string, potenza_cv double, prezzo_base_eur double, published_at timestamp"


def test_readers_see_one_refresh(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", database="one_refresh_test")
    specs = spark.createDataFrame([(1, "Aster", "M1", 90.0, 1000.0)], SHEET.rsplit(",", 1)[0])

    def publish(n):
        rows = spark.range(n).select(F.lit(1).cast("bigint").alias("id"), F.lit("Aster").alias("marca"), F.lit("M1").alias("modello"))
        J.publish_refresh(lake, V.checked_rows(rows, specs))

    publish(10)
    second = threading.Thread(target=publish, args=(25,))
    second.start()
    seen = []
    while second.is_alive() or not seen or seen[-1] != 25:
        tables = lake.read_together([V.SILVER, *V.GOLD_REPORTS])
        counts = {tables[V.SILVER].count()} | {tables[g].agg(F.sum("n_veicoli")).first()[0] for g in V.GOLD_REPORTS}
        assert len(counts) == 1
        seen.append(counts.pop())
    assert seen[0] in (10, 25) and set(seen) <= {10, 25}
    changes = J.brand_report_changes(lake).collect()
    assert [(r["n_veicoli_before"], r["n_veicoli_after"]) for r in changes] == [(10, 25)]


def test_revision_in_parts_and_twice(spark):
    day = lambda d: datetime(2026, 5, d)
    base = spark.createDataFrame([(1, "A", None, 5.0, 1.0, None), (2, "B", "x", 6.0, 1.0, None), (2, "B", "x", 6.0, 1.0, None)], SHEET)
    lines = [(1, "A", None, 10.0, 1.0, day(2)), (1, "A", None, 11.0, 1.0, day(2)), (1, "A", None, 9.0, 1.0, day(1)), (3, "C", "y", None, 1.0, day(1))]
    expected = sorted([lines[0], lines[1], lines[3], (2, "B", "x", 6.0, 1.0, None), (2, "B", "x", 6.0, 1.0, None)], key=str)
    for groups in ([lines], [lines, lines], [lines[:1], lines[1:]], [lines[2:], lines[:1], lines[1:2]]):
        sheet = base
        for group in groups:
            sheet = upsert_sheet(sheet, spark.createDataFrame(group, SHEET), V.SPEC_KEYS)
        assert sorted(map(tuple, sheet.collect()), key=str) == expected


def test_rejected_rows_name_their_rules(spark):
    rows = spark.createDataFrame([(1, None), (None, None), (3, 5)], "a int, b int")
    rules = [Rule("z rule", "a > 0"), Rule("b rule", "b > 0")]
    assert [tuple(r) for r in rejected(rows, rules).collect()] == [(1, None, ["b rule"]), (None, None, ["b rule", "z rule"])]
    assert rejected(rows, []).count() == 0


def test_near_matches_ignore_case_and_outer_space_only(spark):
    keys = "id bigint, marca string, modello string"
    read = spark.createDataFrame([(1, " ÉTOILE", "a b"), (1, " ÉTOILE", "a b"), (1, "Etoile", "a b"), (1, "Étoile", "ab"), (1, "Étoile", "A b"), (2, "X", None)], keys)
    sheet = spark.createDataFrame([(1, "Étoile", "A b"), (1, "Étoile", "A b"), (2, "X", None)], keys)
    assert [tuple(r) for r in A.near_spec_matches(read, sheet).collect()] == [(1, " ÉTOILE", "a b", "Étoile", "A b", 2)]
