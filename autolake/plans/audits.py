"""Data audits: where records, sheet lines and landing files go wrong.

Each function takes DataFrames and returns one; none gathers a key's rows
in one task.  Counts use partial aggregation before any shuffle, and
reading-side keys are reduced to distinct keys before they meet the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.functions.columns import ascii_lower, is_blank, json_object
from autolake.operators.enrich import MATCHED
from autolake.operators.quality import Rule, rule_metrics
from autolake.plans import vehicles as V
from autolake.sources.landing import folder_date


def spec_match_coverage(silver_rows: DataFrame) -> DataFrame:
    """Per brand: silver rows, rows with no sheet line, and their share (unrounded).

    ``silver_rows`` must carry the ``_matched`` flag of the lookup.
    """
    return (silver_rows.groupBy("marca")
            .agg(F.count(F.lit(1)).alias("n_veicoli"), F.count_if(~F.col(MATCHED)).alias("n_without_spec"))
            .withColumn("share_without_spec", F.col("n_without_spec") / F.col("n_veicoli")))


def orphan_specs(specs: DataFrame, readings: DataFrame) -> DataFrame:
    """Sheet lines whose exact key no reading carries; a null key part never matches."""
    keys = readings.select(*V.SPEC_KEYS).dropna().distinct()
    return specs.join(keys, V.SPEC_KEYS, "left_anti").select(*specs.columns)


def duplicate_spec_keys(specs: DataFrame, readings: DataFrame) -> DataFrame:
    """Sheet keys (no null part) on two or more lines, with the rows the join adds."""
    repeated = (specs.dropna(subset=V.SPEC_KEYS).groupBy(*V.SPEC_KEYS)
                .agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") >= 2))
    per_key = readings.dropna(subset=V.SPEC_KEYS).groupBy(*V.SPEC_KEYS).agg(F.count(F.lit(1)).alias("n_readings"))
    return (repeated.join(per_key, V.SPEC_KEYS, "left")
            .select(*V.SPEC_KEYS, "n_lines", F.coalesce("n_readings", F.lit(0)).alias("n_readings"))
            .withColumn("n_extra_rows", F.col("n_readings") * (F.col("n_lines") - 1)))


def duplicate_records(readings: DataFrame) -> DataFrame:
    """Records sent more than once: equal in every record column, nulls equal.

    First counted per (record, file), then per record, so the distinct file
    count needs no second distinct aggregation.
    """
    per_file = readings.groupBy(*V.RECORD_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy(*V.RECORD_COLUMNS)
            .agg(F.sum("_n").alias("n_copies"), F.count("source_file").alias("n_files"))
            .where(F.col("n_copies") >= 2))


def hybrid_case_mismatches(readings: DataFrame) -> DataFrame:
    """Engine texts mentioning hybrid in another letter case than the rule's ``Hybrid``."""
    text = F.col("motorizzazione")
    odd = ascii_lower(text).contains("hybrid") & ~text.contains("Hybrid")
    return readings.where(odd).groupBy("motorizzazione").agg(F.count(F.lit(1)).alias("n_rows"))


def quality_failures_by_file(readings: DataFrame) -> DataFrame:
    """Per landing file: rows, null ids, null brands, rows failing either; failing files only."""
    null_id = F.col("id").isNull()
    null_brand = F.col("marca").isNull()
    return (readings.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(null_id).alias("n_null_id"),
                 F.count_if(null_brand).alias("n_null_marca"), F.count_if(null_id | null_brand).alias("n_dropped"))
            .where(F.col("n_dropped") > 0))


def powertrain_power_matrix(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.groupBy(V.POWERTRAIN, V.POWER_CLASS).agg(F.count(F.lit(1)).alias("n_veicoli"))


def zero_emission_share(silver_rows: DataFrame) -> DataFrame:
    """Per brand: rows, zero-emission rows and their share, greenest brand first."""
    return (silver_rows.groupBy("marca")
            .agg(F.count(F.lit(1)).alias("n_veicoli"), F.count_if(F.col(V.ZERO_EMISSION)).alias("n_zero_emissioni"))
            .withColumn("share_zero", F.col("n_zero_emissioni") / F.col("n_veicoli"))
            .orderBy(F.col("share_zero").desc(), F.col("marca").asc()))


def quantiles_by_powertrain(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per powertrain with a mergeable sketch (relative rank error 1/accuracy)."""
    return (readings.withColumn(V.POWERTRAIN, V.powertrain()).groupBy(V.POWERTRAIN)
            .agg(F.count(F.lit(1)).alias("n_veicoli"),
                 F.percentile_approx("emissioni_co2_gkm", [0.5, 0.9], accuracy).alias("_co2"),
                 F.percentile_approx("accelerazione_0_100_s", 0.5, accuracy).alias("p50_0_100_s"))
            .select(V.POWERTRAIN, "n_veicoli", F.col("_co2")[0].alias("p50_co2_gkm"),
                    F.col("_co2")[1].alias("p90_co2_gkm"), "p50_0_100_s"))


def distinct_vehicles_by_brand(silver_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct vehicle ids per brand."""
    return (silver_rows.groupBy("marca")
            .agg(F.count(F.lit(1)).alias("n_veicoli"),
                 F.approx_count_distinct("id", rsd).cast("double").alias("n_vehicles_est")))


def late_files(lines: DataFrame) -> DataFrame:
    """Landing files whose landing date (UTC) is after the year/month/day folder of their path.

    Every line of a file shares its landing time, so one grouped pass per
    file gives both the landing date and the line count.
    """
    per_file = lines.groupBy("file_name").agg(F.max("landed_at").alias("_landed"), F.count(F.lit(1)).alias("n_lines"))
    # Calendar date in UTC whatever the session time zone: whole days since the epoch.
    landed = F.date_from_unix_date(F.floor(F.unix_micros("_landed") / F.lit(86_400_000_000)).cast("int"))
    return (per_file.select("file_name", folder_date(F.col("file_name")).alias("folder_date"),
                            landed.alias("landed_date"), "n_lines")
            .where(F.col("landed_date") > F.col("folder_date"))
            .select("file_name", "folder_date", "landed_date",
                    F.datediff("landed_date", "folder_date").cast("int").alias("days_late"), "n_lines"))


def stamp_check(silver_rows: DataFrame, started_us: int, ended_us: int) -> DataFrame:
    """Silver row count, stamped rows, and whether every stamp lies in [started, ended].

    Bounds are microseconds since the epoch, so the session time zone plays no part.
    """
    us = F.unix_micros(V.STAMP)
    return silver_rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(V.STAMP).alias("n_stamped"),
        F.coalesce(F.min(us) >= F.lit(started_us), F.lit(True)).alias("_lo"),
        F.coalesce(F.max(us) <= F.lit(ended_us), F.lit(True)).alias("_hi"),
    ).select("n_rows", "n_stamped", (F.col("_lo") & F.col("_hi")).alias("stamps_in_run"))


# Plausibility checks on readings (name, SQL predicate that a plausible reading satisfies).
# A check whose inputs are null passes: missing values are the quality gate's business.
PLAUSIBILITY_RULES = [
    Rule("velocita_plausibile", "velocita_max_kmh IS NULL OR velocita_max_kmh < 400"),
    Rule("elettrico_senza_carburante",
         "coalesce(NOT (consumo_elettrico_kwh100km IS NOT NULL AND autonomia_elettrica_km IS NOT NULL "
         "AND consumo_misto_wltp_l100km = 0), true)"),
    Rule("plugin_con_autonomia",
         "coalesce(NOT (motorizzazione LIKE '%Plug-in%' AND autonomia_elettrica_km IS NULL), true)"),
    Rule("co2_zero_solo_elettrico",
         "coalesce(NOT (emissioni_co2_gkm = 0 AND consumo_misto_wltp_l100km > 0), true)"),
]


def plausibility(readings: DataFrame) -> DataFrame:
    """Per plausibility check: readings checked, flagged, and the flagged share (one pass)."""
    return (rule_metrics(readings, PLAUSIBILITY_RULES)
            .select("rule_name", "n_checked", F.col("n_failed").alias("n_flagged"),
                    (F.col("n_failed") / F.col("n_checked")).alias("share_flagged")))


def landing_file_profile(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, blank lines, malformed lines, records and landing time."""
    blank = is_blank("line")
    bad = ~blank & json_object("line").isNull()
    return (lines.groupBy(F.col("file_name"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(blank).alias("n_blank"),
                 F.count_if(bad).alias("n_malformed"), F.count_if(~blank & ~bad).alias("n_records"),
                 F.max("landed_at").alias("landed_at")))


def near_spec_matches(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Read keys that miss the sheet only through letter case or outer white space, with the intended sheet key.

    Readings are counted per key before they meet the sheet, so one much-read
    vehicle costs a row per task.
    """
    keys = ["id", "marca", "modello"]
    read = readings.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_readings"))
    sheet = specs.select(*keys).dropna().distinct()

    def plain(col: str) -> F.Column:
        return F.lower(F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")))

    intended = sheet.select(F.col("id").alias("_id"), F.col("marca").alias("spec_marca"), F.col("modello").alias("spec_modello"))
    same = ((F.col("id") == F.col("_id")) & (plain("marca") == plain("spec_marca")) & (plain("modello") == plain("spec_modello")))
    return read.join(sheet, keys, "left_anti").join(intended, same).select(*keys, "spec_marca", "spec_modello", "n_readings")


def report_changes(before: DataFrame, after: DataFrame, key: str, figures: list[str]) -> DataFrame:
    """Each figure of two versions of a report side by side; a key missing from one has nulls there."""
    old, new = (side.select(F.col(key).alias(f"_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in figures])
                for name, side in (("before", before), ("after", after)))
    joined = old.join(new, F.col("_before").eqNullSafe(F.col("_after")), "full")
    return joined.select(F.coalesce("_before", "_after").alias(key), *[f"{c}_{side}" for c in figures for side in ("before", "after")])


def producer_report(listing: DataFrame, bronze: DataFrame, folder_lines: DataFrame) -> DataFrame:
    """What each producer delivered, and what of it reached bronze.

    ``listing`` has a row for each file of the landing folder (``file_name``, ``producer_id``,
    ``size_bytes``, ``landed_at``), ``bronze`` the ingested lines (``source_file``, ``raw_line``) and
    ``folder_lines`` the lines as they lie in the folder (``source_file``, ``line``).  A file is missing if
    it holds a line that is not blank and bronze has none of it.  Lines are counted per
    file before they meet the listing, so a producer with most files costs no more.
    """
    ingested = bronze.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(json_object("raw_line").isNull()).alias("n_malformed"))
    files = listing.join(ingested, "file_name", "left")
    unseen = files.where("n_rows IS NULL").select(F.col("file_name").alias("source_file"))
    missing = (folder_lines.where(~is_blank("line")).join(unseen, "source_file", "left_semi")
               .select(F.col("source_file").alias("file_name"), F.lit(1).alias("missing")).distinct())
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return files.join(missing, "file_name", "left").groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("n_files"), total("size_bytes").alias("total_bytes"), total("n_rows").alias("n_rows"),
        total("n_malformed").alias("n_malformed"), total("missing").alias("n_files_missing"), F.max("landed_at").alias("last_landed_at"))
