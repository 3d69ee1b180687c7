"""Job entry points over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir/<name>.parquet`` and returns a DataFrame.  Jobs that
publish tables write them under a fresh folder of the shared scratch root
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from autolake.operators import enrich as E
from autolake.operators.layout import spread
from autolake.operators.quality import count_columns, keep_valid, metrics_rows, rejected, rules_from_table
from autolake.operators.summary import order_report, row_count, sorted_listing, summarize
from autolake.plans import audits as A
from autolake.plans import vehicles as V
from autolake.session import new_run_folder
from autolake.sources.lake import Lake
from autolake.sources.landing import ANY_AGE, field_profile, folder_date, malformed_lines, number_kinds, parse_records, rescued_values
from autolake.sources.schema_store import SchemaStore
from autolake.streaming.ingest import new_run_id
from autolake.streaming.keyed import KeyedTable
from autolake.streaming.stage import MicroBatchStage


# ----------------------------------------------------------------- inputs
def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "vehicle_readings").select(*V.READING_COLUMNS)


def specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "vehicle_specs").select(*V.SPEC_TYPES)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder as lines, named as a file scan names them, spread for parsing."""
    return spread(table(spark, tables_dir, "landing_lines").select(
        F.col("file_name").alias("source_file"), "line_no", "landed_at", "line"))


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stored table read as a stream, oldest files first.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream watches folders.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def readings_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return table_stream(spark, tables_dir, "vehicle_readings", max_files_per_trigger).select(*V.READING_COLUMNS)


def _lake(spark: SparkSession, name: str) -> Lake:
    folder = new_run_folder(spark, name)
    return Lake(spark, folder, database=folder.rsplit("/", 1)[-1].replace("-", "_"))


# ------------------------------------------------------- row-level rules
def powertrain_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir).select(
        "source_file", "id", "consumo_misto_wltp_l100km", "consumo_elettrico_kwh100km",
        "autonomia_elettrica_km", "motorizzazione", V.powertrain().alias(V.POWERTRAIN))


def zero_emission_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir).select("source_file", "id", "emissioni_co2_gkm",
                                              V.zero_emission().alias(V.ZERO_EMISSION))


def power_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specs(spark, tables_dir).select("id", "marca", "modello", "potenza_cv",
                                           V.power_class().alias(V.POWER_CLASS))


def spec_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.enrich(readings(spark, tables_dir), specs(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings passing every drop rule the rules table lists for silver; counts stored beside."""
    rules = rules_from_table(table(spark, tables_dir, "quality_rules"), V.SILVER)
    lake = _lake(spark, "quality_gate")
    obs = Observation("quality_gate")
    checked = readings(spark, tables_dir).observe(obs, *count_columns(rules))
    rows_path = lake.write_version(keep_valid(checked, rules), "readings_valid")
    metrics_path = lake.write_version(metrics_rows(spark, rules, obs.get), "readings_valid_metrics")
    lake.publish_versions([("readings_valid", rows_path, "Readings passing the silver drop rules"),
                           ("readings_valid_metrics", metrics_path, "Rule counts of the gate")])
    return lake.read("readings_valid")


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings the silver drop rules turn away, with the rules each one failed, so they can be repaired."""
    rules = rules_from_table(table(spark, tables_dir, "quality_rules"), V.SILVER)
    lake = _lake(spark, "rejected")
    lake.replace(rejected(readings(spark, tables_dir), rules), "scartati", "Readings the silver drop rules turn away, with the failed rules")
    return lake.read("scartati")


# --------------------------------------------------------------- silver
def _silver_rows(spark: SparkSession, tables_dir: str, matched_flag: bool = False) -> DataFrame:
    rows = V.derive(V.enrich(readings(spark, tables_dir), specs(spark, tables_dir), matched_flag))
    return keep_valid(rows, V.SILVER_RULES)


def build_silver(spark: SparkSession, tables_dir: str, lake: Lake) -> dict:
    """Write silver and its rule metrics in one pass over the joined rows."""
    obs = Observation("silver_gate")
    checked = V.checked_rows(spread(readings(spark, tables_dir)), specs(spark, tables_dir)).observe(
        obs, *count_columns(V.SILVER_RULES))
    rows = keep_valid(checked, V.SILVER_RULES).withColumn(V.STAMP, F.current_timestamp())
    silver_path = lake.write_version(rows, V.SILVER)
    totals = obs.get
    metrics_path = lake.write_version(metrics_rows(spark, V.SILVER_RULES, totals), f"{V.SILVER}_metrics")
    lake.publish_versions([(V.SILVER, silver_path, V.DESCRIPTIONS[V.SILVER]),
                           (f"{V.SILVER}_metrics", metrics_path, "Quality-rule counts of the silver stage")])
    return totals


def silver_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "silver")
    build_silver(spark, tables_dir, lake)
    return lake.read(V.SILVER)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule counts of the silver gate, as the silver build stored them beside the table."""
    lake = _lake(spark, "silver")
    build_silver(spark, tables_dir, lake)
    return lake.read(f"{V.SILVER}_metrics")


def ingest_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver once and check every row carries a stamp from inside that run."""
    lake = _lake(spark, "stamp")
    started = dt.datetime.now(dt.timezone.utc)
    build_silver(spark, tables_dir, lake)
    ended = dt.datetime.now(dt.timezone.utc)
    return A.stamp_check(lake.read(V.SILVER), int(started.timestamp() * 1_000_000),
                         int(ended.timestamp() * 1_000_000) + 1)


# ---------------------------------------------------------------- gold
def _gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = V.GOLD_REPORTS[name]
    lake = _lake(spark, "gold")
    lake.replace(summarize(_silver_rows(spark, tables_dir), spec, sort=False), name, V.DESCRIPTIONS[name])
    return order_report(lake.read(name), spec)


def report_by_powertrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, V.GOLD_POWERTRAIN)


def report_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, V.GOLD_BRAND)


def report_by_power_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, V.GOLD_POWER_CLASS)


def emissions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emissions report as SQL over the stored raw table, given by path."""
    return spark.sql(V.emissions_sql(f"{tables_dir.rstrip('/')}/vehicle_readings.parquet"))


def brand_powertrain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = V.BY_BRAND_POWERTRAIN
    return summarize(_silver_rows(spark, tables_dir), spec).orderBy("marca", V.POWERTRAIN)


def powertrain_power_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.powertrain_power_matrix(_silver_rows(spark, tables_dir))


def zero_emission_share_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.zero_emission_share(_silver_rows(spark, tables_dir))


def spec_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.spec_match_coverage(_silver_rows(spark, tables_dir, matched_flag=True))


def distinct_vehicles_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_vehicles_by_brand(_silver_rows(spark, tables_dir))


def quantiles_by_powertrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quantiles_by_powertrain(readings(spark, tables_dir))


# ----------------------------------------------------------- raw table
def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(table(spark, tables_dir, "vehicle_readings"))


def raw_listing_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Ties on id are broken by file and record columns so a vehicle holding a
    # large share of rows is spread over several sorted partitions.
    return sorted_listing(readings(spark, tables_dir), "id", ["source_file", "landed_at", "marca", "modello",
                                                              "accelerazione_0_100_s", "autonomia_km"])


def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "roundtrip")
    lake.replace(readings(spark, tables_dir), V.BRONZE_READINGS, V.DESCRIPTIONS[V.BRONZE_READINGS])
    return lake.read(V.BRONZE_READINGS)


# -------------------------------------------------------------- audits
def orphan_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_specs(specs(spark, tables_dir), readings(spark, tables_dir))


def duplicate_spec_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_spec_keys(specs(spark, tables_dir), readings(spark, tables_dir))


def duplicate_readings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_records(readings(spark, tables_dir))


def hybrid_case_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hybrid_case_mismatches(readings(spark, tables_dir))


def quality_failures_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quality_failures_by_file(readings(spark, tables_dir))


def plausibility_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plausibility(readings(spark, tables_dir))


def near_spec_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.near_spec_matches(readings(spark, tables_dir), specs(spark, tables_dir))


# ------------------------------------------------------ landing lines
def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.landing_file_profile(spread(table(spark, tables_dir, "landing_lines")))


def late_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_files(table(spark, tables_dir, "landing_lines"))


def malformed_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_lines(landing_lines(spark, tables_dir)).select("source_file", "line_no", "line")


def conform_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_kinds(landing_lines(spark, tables_dir), V.NUMERIC_FIELDS)


def landing_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the keys of the landing records and store the field list for later runs."""
    profile = field_profile(landing_lines(spark, tables_dir))
    folder = new_run_folder(spark, "schema")
    profile.write.parquet(f"{folder}/profile")
    stored = spark.read.parquet(f"{folder}/profile")
    fields = [r["field"] for r in stored.select("field").collect()]
    SchemaStore(spark, f"{folder}/fields").widen(fields, V.READING_FIELDS, new_run_id())
    return stored


def rescued_landing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, beside bronze, every landing value that its typed columns lose."""
    lake = _lake(spark, "rescued")
    lake.replace(rescued_values(landing_lines(spark, tables_dir), V.READING_FIELDS), f"{V.BRONZE_READINGS}_rescued",
                 "Values of the landing records that the columns of bronze cannot hold, by file, line and key")
    return lake.read(f"{V.BRONZE_READINGS}_rescued")


# ------------------------------------------------------- keyed tables
CURRENT_STATE = "stato_veicoli"
FIRST_COPIES = "prove_uniche"


def current_state_table(lake: Lake) -> KeyedTable:
    """One row per vehicle: its record of the latest writing day, then landing time, file and line."""
    return KeyedTable(lake, CURRENT_STATE, "Latest test record of every vehicle", ["id"],
                      [folder_date(F.col("source_file")), F.col("landed_at"), F.col("source_file"), F.col("line_no")], last=True)


def vehicle_records(lines: DataFrame) -> DataFrame:
    """The landing records that name a vehicle.

    Spark would move a filter on a parsed field below the parsing and there parse each line
    again for every use of the field; it leaves a filter above ``inline`` in place.
    """
    records = parse_records(lines, V.READING_FIELDS, keep_line=False)
    return records.select(F.inline(F.array(F.struct(*records.columns)))).where("id IS NOT NULL")


def latest_records(lake: Lake, lines: DataFrame, checkpoint: str) -> DataFrame:
    """Keep each vehicle's latest record current from a stream of landing lines."""
    return current_state_table(lake).drain(vehicle_records(lines), checkpoint).select(*V.RECORD_COLUMNS, "source_file", "line_no", "landed_at")


def first_copies(lake: Lake, readings: DataFrame, checkpoint: str) -> DataFrame:
    """Keep the first landed copy of every record of a stream, however much later the others land."""
    table = KeyedTable(lake, FIRST_COPIES, "Test records without those sent again", V.RECORD_COLUMNS, [F.col("landed_at"), F.col("source_file")])
    return table.drain(readings, checkpoint).select(*V.READING_COLUMNS)


# ------------------------------------------------------ sheet versions
CURRENT_SHEET = "specifiche_correnti"
_SHEET_TEXT = "Specification sheet with revisions applied"


def sheet_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "spec_updates").select(*V.SPEC_TYPES, "published_at")


def current_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sheet, then apply every revision to the stored sheet."""
    lake = _lake(spark, "sheet")
    lake.replace(specs(spark, tables_dir).withColumn("published_at", F.lit(None).cast("timestamp")), CURRENT_SHEET, _SHEET_TEXT)
    return apply_revisions(lake, sheet_revisions(spark, tables_dir))


def apply_revisions(lake: Lake, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the lake's current sheet; applying them again, or in parts, gives the same sheet."""
    lake.replace(E.upsert_sheet(lake.read(CURRENT_SHEET), revisions, V.SPEC_KEYS), CURRENT_SHEET, _SHEET_TEXT)
    return lake.read(CURRENT_SHEET)


def spec_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sheet key with the interval in which it was valid."""
    versions = E.sheet_versions(specs(spark, tables_dir), sheet_revisions(spark, tables_dir), V.SPEC_KEYS, V.SPEC_VALUES)
    return versions.select(*V.SPEC_TYPES, F.col("_version").alias("version"), F.col("_valid_from").alias("valid_from"),
                           F.col("_valid_to").alias("valid_to"))


def late_spec_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, fill in its unmatched rows from later sheet revisions, and republish it with its reports."""
    lake = _lake(spark, "backfill")
    rows = _silver_rows(spark, tables_dir, matched_flag=True)
    publish_refresh(lake, rows.withColumn("spec_published_at", F.lit(None).cast("timestamp")))
    filled = E.backfill(lake.read(V.SILVER), sheet_revisions(spark, tables_dir), V.SPEC_KEYS, V.SPEC_VALUES)
    publish_refresh(lake, filled.withColumn(V.POWER_CLASS, V.power_class()))
    return lake.read(V.SILVER).select(*V.READING_COLUMNS, *V.SPEC_VALUES, V.POWER_CLASS, "spec_published_at")


def enrich_as_of_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = E.sheet_versions(specs(spark, tables_dir), sheet_revisions(spark, tables_dir), V.SPEC_KEYS, V.SPEC_VALUES)
    # By a shuffle: every task would otherwise hold all versions of the sheet.
    rows = E.as_of_lookup(readings(spark, tables_dir), versions.hint("merge"), V.SPEC_KEYS, "landed_at", V.SPEC_VALUES)
    return keep_valid(rows, V.SILVER_RULES).withColumn(V.POWER_CLASS, V.power_class())


# ------------------------------------------------------------ streaming
def vehicle_stage(spark: SparkSession, tables_dir: str, root: str, lake: Lake | None = None,
                  summaries: bool = False, kind: type[MicroBatchStage] = MicroBatchStage) -> MicroBatchStage:
    """The silver stage over readings batches, enriched from the sheet in ``tables_dir``; ``kind`` may extend the stage."""
    sheet_path = f"{tables_dir.rstrip('/')}/vehicle_specs.parquet"

    def check(batch: DataFrame) -> DataFrame:
        # The sheet is opened afresh for every micro-batch.  It is joined by a shuffle: sent to every
        # task instead, it would pass through the driver once per micro-batch.
        return V.checked_rows(batch, spark.read.parquet(sheet_path).select(*V.SPEC_TYPES).hint("merge"))

    return kind(spark, root, check, V.SILVER_RULES, V.STAMP,
                summaries=V.GOLD_REPORTS if summaries else None, lake=lake,
                           descriptions=V.DESCRIPTIONS,
                table_name=V.SILVER if lake is not None else None)


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver maintained from the readings stream; returns the described silver view."""
    root = new_run_folder(spark, "silver_stream")
    lake = Lake(spark, f"{root}/lake", database=root.rsplit("/", 1)[-1].replace("-", "_"))
    stage = vehicle_stage(spark, tables_dir, f"{root}/silver", lake=lake)
    stage.drain(readings_stream(spark, tables_dir), f"{root}/checkpoint")
    return lake.read(V.SILVER)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "gold_incremental")
    lake = Lake(spark, f"{root}/lake", database=root.rsplit("/", 1)[-1].replace("-", "_"))
    stage = vehicle_stage(spark, tables_dir, f"{root}/silver", lake=lake, summaries=True)
    stage.drain(readings_stream(spark, tables_dir), f"{root}/checkpoint")
    return order_report(lake.read(V.GOLD_BRAND), V.BY_BRAND)


def publish_refresh(lake: Lake, silver: DataFrame) -> dict[str, str]:
    """Write silver and the reports computed from it, then publish all of them in one step; returns their paths."""
    path = lake.write_version(silver, V.SILVER)
    stored = lake.spark.read.parquet(path)
    return lake.publish_many([(name, summarize(stored, spec, sort=False), V.DESCRIPTIONS[name]) for name, spec in V.GOLD_REPORTS.items()],
                             ready=[(V.SILVER, path, V.DESCRIPTIONS[V.SILVER])])


def brand_report_changes(lake: Lake) -> DataFrame:
    """The published brand report beside the one that it replaced, found by the table's name."""
    after, before = (lake.spark.read.parquet(r["path"]) for r in lake.versions(V.GOLD_BRAND).limit(2).collect())
    return A.report_changes(before, after, "marca", ["n_veicoli", "potenza_media_cv", "media_prezzo_eur"])


def atomic_gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver and the three reports as one refresh; list what readers of all four now see.

    Readers resolve the four tables together, so they see the old or the new
    refresh and never a mix; old versions stay in place for readers already
    reading them.  One row per table: name, version path and row count.
    """
    lake = _lake(spark, "publish")
    rows = _silver_rows(spark, tables_dir).withColumn(V.STAMP, F.current_timestamp())
    paths = publish_refresh(lake, rows)
    counted = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), F.lit(paths[name]).alias("version_path"), "n_rows")
               for name, df in lake.read_together([V.SILVER, *V.GOLD_REPORTS]).items()]
    return reduce(DataFrame.unionByName, counted)
