"""The vehicle pipeline: records of consumption, emissions and performance.

Column names, labels, rule names and table names are the interface
shared with the producer and with report readers, so they keep the
producer's Italian names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.functions.columns import band, case_sql, classify, equals_flag, rounded_mean_sql
from autolake.operators.enrich import lookup
from autolake.operators.quality import Rule, keep_valid
from autolake.operators.summary import Mean, Summary

# Fields of a landing record, in record order, with the type each is read as.
READING_FIELDS = {
    "id": "bigint",
    "marca": "string",
    "modello": "string",
    "motorizzazione": "string",
    "consumo_misto_wltp_l100km": "double",
    "consumo_elettrico_kwh100km": "double",
    "autonomia_elettrica_km": "double",
    "emissioni_co2_gkm": "double",
    "accelerazione_0_100_s": "double",
    "autonomia_km": "double",
    "velocita_max_kmh": "double",
    "colore": "string",
}
NUMERIC_FIELDS = {k: v for k, v in READING_FIELDS.items() if v in ("bigint", "double")}
RECORD_COLUMNS = list(READING_FIELDS)
READING_COLUMNS = RECORD_COLUMNS + ["source_file", "landed_at"]

# Columns of the specification sheet and their types.
SPEC_TYPES = {"id": "bigint", "marca": "string", "modello": "string",
              "potenza_cv": "double", "prezzo_base_eur": "double"}
SPEC_KEYS = ["id", "marca", "modello"]
SPEC_VALUES = ["potenza_cv", "prezzo_base_eur"]

# Powertrain classes: (label, SQL predicate) tried in order, first match wins;
# vehicles matching none are thermal.  The tests are for null, not zero, and
# the engine-text test is case-sensitive.
POWERTRAIN_RULES = [
    ("Elettrico", "consumo_misto_wltp_l100km IS NULL AND consumo_elettrico_kwh100km IS NOT NULL"),
    ("PHEV", "autonomia_elettrica_km IS NOT NULL"),
    ("Ibrido", "motorizzazione LIKE '%Hybrid%'"),
]
POWERTRAIN_DEFAULT = "Termico"

# Power classes by horsepower: at most 100, at most 200, anything else
# (unknown power included).
POWER_BOUNDS = [100, 200]
POWER_LABELS = ["Lenta", "Media"]
POWER_ABOVE = "Veloce"

# Drop rules of the silver stage (name, predicate); names are reported as-is.
SILVER_RULES = [Rule("id_valido", "id IS NOT NULL"), Rule("marca valida", "marca IS NOT NULL")]

# Table names and their descriptions.
BRONZE_READINGS = "bronze_consumi"
BRONZE_SPECS = "bronze_specifiche"
SILVER = "silver_veicoli"
GOLD_POWERTRAIN = "gold_per_alimentazione"
GOLD_BRAND = "gold_per_marca"
GOLD_POWER_CLASS = "gold_per_classe_potenza"
DESCRIPTIONS = {
    BRONZE_READINGS: "Every landed test record as parsed, with its file and line",
    BRONZE_SPECS: "Horsepower and list price by vehicle, as the current sheet states them",
    SILVER: "Test records that pass the drop rules, with horsepower, price and the three derived classes",
    GOLD_POWERTRAIN: "Record counts and mean figures for electric, plug-in, hybrid and other cars",
    GOLD_BRAND: "Record counts and mean power, speed and price of each brand, strongest first",
    GOLD_POWER_CLASS: "Record counts and mean power, speed and price of slow, medium and fast cars",
}

POWERTRAIN = "tipo_di_alimentazione"
ZERO_EMISSION = "zero_emissioni"
POWER_CLASS = "classe_potenza"
STAMP = "ingested_at"
ADDED = [*SPEC_VALUES, POWERTRAIN, ZERO_EMISSION, POWER_CLASS, STAMP]  # columns that silver adds to a reading

BY_POWERTRAIN = Summary(
    by=(POWERTRAIN,),
    means=(Mean("potenza_media_cv", "potenza_cv", 1), Mean("media_0_100_s", "accelerazione_0_100_s", 1),
           Mean("media_prezzo_eur", "prezzo_base_eur", 0), Mean("media_consumo_misto", "consumo_misto_wltp_l100km", 1),
           Mean("media_consumo_elettrico", "consumo_elettrico_kwh100km", 1), Mean("media_co2_gkm", "emissioni_co2_gkm", 1)),
    order=(("media_prezzo_eur", "asc_nulls_first"),),
)
_PERFORMANCE = (Mean("potenza_media_cv", "potenza_cv", 1), Mean("media_0_100_s", "accelerazione_0_100_s", 1),
                Mean("media_velocita_max", "velocita_max_kmh", 1), Mean("media_prezzo_eur", "prezzo_base_eur", 0))
_FASTEST_FIRST = (("potenza_media_cv", "desc"), ("media_velocita_max", "desc"))
BY_BRAND = Summary(by=("marca",), means=_PERFORMANCE, order=_FASTEST_FIRST)
BY_POWER_CLASS = Summary(by=(POWER_CLASS,), means=_PERFORMANCE, order=_FASTEST_FIRST)
BY_BRAND_POWERTRAIN = Summary(
    by=("marca", POWERTRAIN),
    means=(Mean("potenza_media_cv", "potenza_cv", 1), Mean("media_prezzo_eur", "prezzo_base_eur", 0),
           Mean("media_co2_gkm", "emissioni_co2_gkm", 1)),
)
GOLD_REPORTS = {GOLD_POWERTRAIN: BY_POWERTRAIN, GOLD_BRAND: BY_BRAND, GOLD_POWER_CLASS: BY_POWER_CLASS}


def powertrain() -> F.Column:
    return classify(POWERTRAIN_RULES, POWERTRAIN_DEFAULT)


def powertrain_sql() -> str:
    return case_sql(POWERTRAIN_RULES, POWERTRAIN_DEFAULT)


def power_class(col: str = "potenza_cv") -> F.Column:
    return band(col, POWER_BOUNDS, POWER_LABELS, POWER_ABOVE)


def zero_emission(col: str = "emissioni_co2_gkm") -> F.Column:
    return equals_flag(col, 0.0)


def enrich(readings: DataFrame, specs: DataFrame, matched_flag: bool = False) -> DataFrame:
    """Readings left-joined to the sheet on exact (id, marca, modello)."""
    return lookup(readings, specs, SPEC_KEYS, SPEC_VALUES, matched_flag=matched_flag)


def derive(df: DataFrame) -> DataFrame:
    """Add powertrain class, zero-emission flag and power class."""
    return df.withColumns({POWERTRAIN: powertrain(), ZERO_EMISSION: zero_emission(), POWER_CLASS: power_class()})


def with_reading_fields(readings: DataFrame) -> DataFrame:
    """Add reading fields a batch lacks as typed nulls (a batch with no electric car has no electric columns)."""
    missing = {k: F.lit(None).cast(t) for k, t in READING_FIELDS.items() if k not in readings.columns}
    return readings.withColumns(missing) if missing else readings


def checked_rows(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """The rows the silver gate checks: enriched and derived, not yet filtered."""
    return derive(enrich(with_reading_fields(readings), specs))


def silver(readings: DataFrame, specs: DataFrame, rules: list[Rule] | None = None,
           stamp: bool = True) -> DataFrame:
    """Silver rows: enriched, derived, gated and (optionally) stamped with processing time."""
    rows = keep_valid(checked_rows(readings, specs), SILVER_RULES if rules is None else rules)
    return rows.withColumn(STAMP, F.current_timestamp()) if stamp else rows


def emissions_sql(table_path: str) -> str:
    """The emissions report over raw readings, as SQL over a stored table given by path."""
    quoted = table_path.replace("`", "``")
    return f"""
SELECT {powertrain_sql()} AS tipo_alimentazione,
       COUNT(*) AS n_veicoli,
       {rounded_mean_sql("emissioni_co2_gkm", 1)} AS media_co2_gkm,
       {rounded_mean_sql("accelerazione_0_100_s", 2)} AS media_0_100_s,
       {rounded_mean_sql("autonomia_km", 0)} AS media_autonomia_km
FROM parquet.`{quoted}`
GROUP BY 1
ORDER BY media_co2_gkm ASC NULLS FIRST, tipo_alimentazione
"""
