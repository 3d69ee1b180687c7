"""Tables about vehicles beyond the reports: the catalogue, repaired readings and weekly emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.operators.layout import deal
from autolake.operators.quality import keep_valid
from autolake.plans import vehicles as V
from autolake.plans.jobs import _lake, publish_refresh, readings, specs
from autolake.sources.lake import Lake
from autolake.sources.landing import folder_date

CATALOGUE = "catalogo_veicoli"
REPAIRED = "letture_riparate"
WEEKLY = "emissioni_settimanali"
REPAIRED_FIELD = "repaired_field"
FIGURES = [c for c, kind in V.READING_FIELDS.items() if kind == "double"]


# ----------------------------------------------------------- catalogue
def consolidate(rows: DataFrame) -> DataFrame:
    """One record per vehicle id from all its distinct records; records sent again change nothing.

    Texts are the most frequent one without outer spaces, ties going to the smallest.  Figures
    are lower medians, or null where more than half of the records lack them.  Both
    are aggregates of value counts that merge, so a vehicle with most records is summed up in every task.
    """
    records = deal(rows.where("id IS NOT NULL"), V.RECORD_COLUMNS).distinct()
    texts = [F.expr(f"mode() WITHIN GROUP (ORDER BY trim(BOTH ' ' FROM {c}))").alias(c) for c in ("marca", "modello", "motorizzazione")]
    figures = [F.expr(f"CASE WHEN 2 * count({c}) >= count(*) THEN percentile_disc(0.5) WITHIN GROUP (ORDER BY {c}) END").alias(c) for c in FIGURES]
    merged = records.groupBy("id").agg(*texts, *figures, F.count("*").alias("n_records"))
    return merged.select("id", "marca", "modello", "motorizzazione", *FIGURES, V.powertrain().alias(V.POWERTRAIN), "n_records")


def vehicle_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one consolidated record per vehicle, so that often-reported vehicles do not outweigh the others."""
    lake = _lake(spark, "catalogue")
    lake.replace(consolidate(readings(spark, tables_dir)), CATALOGUE, "One consolidated record per vehicle")
    return lake.read(CATALOGUE)


# ------------------------------------------------------------- repairs
def _only_value(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """The ``value`` of each group that has exactly one, as ``found``."""
    return (rows.dropna(subset=[*by, value]).groupBy(*by).agg(F.min(value).alias("found"), F.max(value).alias("_last"))
            .where("found = _last").drop("_last"))


def repair_readings(rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """Readings lacking either id or brand, completed where the other data leaves one possible value.

    An id comes from all readings and sheet lines of the same brand and model, a brand from the
    sheet lines of the same id.  Repairs rest on the original values only.
    """
    named = rows.select(*V.SPEC_KEYS).union(sheet.select(*V.SPEC_KEYS))
    lacks_id = rows.where("id IS NULL AND marca IS NOT NULL").join(_only_value(named, ["marca", "modello"], "id"), ["marca", "modello"])
    lacks_brand = rows.where("id IS NOT NULL AND marca IS NULL").join(_only_value(sheet, ["id"], "marca"), "id")
    repaired = [part.withColumn(c, F.col("found")).select(*V.READING_COLUMNS, F.lit(c).alias(REPAIRED_FIELD))
                for c, part in (("id", lacks_id), ("marca", lacks_brand))]
    return repaired[0].union(repaired[1])


def add_repaired(lake: Lake, repaired: DataFrame, sheet: DataFrame) -> None:
    """Republish silver and its reports with the repaired readings in place of those repaired before."""
    silver = lake.read_path(V.SILVER)  # by path: readers by name see the columns that silver began with
    if REPAIRED_FIELD in silver.columns:
        silver = silver.where(F.col(REPAIRED_FIELD).isNull())
    publish_refresh(lake, silver.unionByName(keep_valid(V.checked_rows(repaired, sheet), V.SILVER_RULES), allowMissingColumns=True))


def recovered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair readings that silver drops, store them, and add them to silver."""
    lake, sheet, rows = _lake(spark, "repairs"), specs(spark, tables_dir), readings(spark, tables_dir)
    publish_refresh(lake, keep_valid(V.checked_rows(rows, sheet), V.SILVER_RULES))
    lake.replace(repair_readings(rows, sheet), REPAIRED, "Readings whose missing id or brand other data supplies")
    add_repaired(lake, lake.read(REPAIRED), sheet)
    return lake.read(REPAIRED)


# ------------------------------------------------------ weekly emissions
def by_week(rows: DataFrame) -> DataFrame:
    """CO2 and counts per powertrain and week of the folder date; ``n_late`` landed after the week's Sunday."""
    week = F.to_date(F.date_trunc("week", folder_date(F.col("source_file"))))
    late = F.unix_seconds("landed_at") >= (F.unix_date("week_start") + 7) * 86400
    return (rows.withColumn("week_start", week).groupBy("week_start", V.powertrain().alias(V.POWERTRAIN))
            .agg(F.count("*").alias("n_readings"), F.avg("emissioni_co2_gkm").alias("media_co2_gkm"), F.count_if(late).alias("n_late")))


def follow_weeks(lake: Lake, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Keep the weekly table current from a stream of readings, however late they land.

    Spark keeps the sums of all weeks as the stream's state, a few rows a week, and every
    micro-batch replaces the table by the whole result; a replayed batch writes the same.
    """
    (by_week(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .foreachBatch(lambda weeks, _: lake.replace(weeks, WEEKLY, "CO2 per powertrain and week")).trigger(availableNow=True).start().awaitTermination())
    return lake.read(WEEKLY)
