"""Large landing files are read in parts with the right line numbers; new fields are readable while the ingest runs."""

import os
import random
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from autolake.plans import vehicles as V
from autolake.plans.vehicle_tables import REPAIRED_FIELD, add_repaired, follow_weeks, repair_readings
from autolake.plans.jobs import publish_refresh
from autolake.sources.lake import Lake
from autolake.streaming.large_files import places


def lake_in(spark, folder) -> Lake:
    return Lake(spark, f"{folder}/lake", "t_" + folder.rsplit("-", 1)[-1])


def write(path, lines, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + end)


def test_places_do_not_depend_on_batches():
    rng = random.Random(4)
    keys = [(f, p) for f in range(3) for p in range(3) for _ in range(rng.randrange(1, 9))]
    expected = [keys[:i + 1].count(k) for i, k in enumerate(keys)]
    for size in (1, 2, 5, 100):
        batches = [pd.DataFrame(keys[i:i + size], columns=["f", "p"]) for i in range(0, len(keys), size)]
        assert [x for out in places((b.f, b.p) for b in batches) for x in out] == expected


def test_weeks_take_late_rows_after_a_restart(spark, scratch):
    def row(day, landed, co2):
        return {"source_file": f"landing/2026/05/{day:02d}/f.json", "landed_at": datetime(2026, 5, landed), "emissioni_co2_gkm": co2}

    lake = lake_in(spark, scratch)
    schema = ", ".join(f"{c} {t}" for c, t in (V.READING_FIELDS | {"source_file": "string", "landed_at": "timestamp"}).items())
    for rows in ([row(4, 4, 100.0), row(10, 10, None)], [row(10, 11, 50.0), row(11, 17, None)]):  # 4 and 11 May 2026 are Mondays
        spark.createDataFrame([{c: r.get(c) for c in V.READING_COLUMNS} for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        weeks = follow_weeks(lake, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/checkpoint").collect()
    assert {(str(r.week_start), r.n_readings, r.media_co2_gkm, r.n_late) for r in weeks} == {("2026-05-04", 3, 75.0, 1), ("2026-05-11", 1, None, 0)}


def test_repaired_readings_join_silver_once(spark, scratch):
    lake = lake_in(spark, scratch)
    sheet = spark.createDataFrame([(1, "Aster", "M1", 90.0, 1000.0), (2, "Boreal", "M2", 90.0, 1.0), (2, "Corvo", "M2", 90.0, 1.0)], "id long, marca string, modello string, potenza_cv double, prezzo_base_eur double")
    keys = [(1, "Aster", "M1"), (None, "Aster", "M1"), (1, None, "M9"), (2, None, "M2"), (None, None, "M1"), (None, "Aster", None)]
    rows = V.with_reading_fields(spark.createDataFrame(keys, "id long, marca string, modello string")).withColumns({"source_file": F.lit("f"), "landed_at": F.current_timestamp()})
    repaired = repair_readings(rows, sheet)
    assert {(r.id, r.marca, r.modello, r[REPAIRED_FIELD]) for r in repaired.collect()} == {(1, "Aster", "M1", "id"), (1, "Aster", "M9", "marca")}
    publish_refresh(lake, V.checked_rows(rows.limit(1), sheet))
    for _ in range(2):
        add_repaired(lake, repaired, sheet)
        assert lake.read(V.SILVER).count() == 3
