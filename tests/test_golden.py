"""The eleven-record fixture: every classification edge case and the four reports, in order."""

import json

import pytest
from pyspark.sql import functions as F

from autolake.operators.summary import summarize
from autolake.plans import vehicles as V

# Made-up test records: one per edge case of the rules (null vs zero, case of
# "Hybrid", power bounds, null keys, a duplicate, a record with only a model).
LINES = [
    {"id": 1, "marca": "Aster", "modello": "E1", "motorizzazione": "Electric", "consumo_elettrico_kwh100km": 15.0, "autonomia_elettrica_km": 400, "emissioni_co2_gkm": 0, "accelerazione_0_100_s": 6.0, "autonomia_km": 400, "velocita_max_kmh": 180},
    {"id": 2, "marca": "Aster", "modello": "P2", "motorizzazione": "1.6 Plug-in Hybrid", "consumo_misto_wltp_l100km": 1.5, "consumo_elettrico_kwh100km": 17.0, "autonomia_elettrica_km": 60, "emissioni_co2_gkm": 30, "accelerazione_0_100_s": 7.5, "autonomia_km": 800, "velocita_max_kmh": 210},
    {"id": 3, "marca": "Borea", "modello": "H3", "motorizzazione": "1.8 Hybrid", "consumo_misto_wltp_l100km": 4.5, "emissioni_co2_gkm": 100, "accelerazione_0_100_s": 11.0, "autonomia_km": 900, "velocita_max_kmh": 170},
    {"id": 4, "marca": "Borea", "modello": "M4", "motorizzazione": "1.0 mild hybrid", "consumo_misto_wltp_l100km": 5.0, "emissioni_co2_gkm": 115, "accelerazione_0_100_s": 12.5, "autonomia_km": 750, "velocita_max_kmh": 165},
    {"id": 5, "marca": "Corvo", "modello": "T5", "motorizzazione": None, "consumo_misto_wltp_l100km": 7.0, "emissioni_co2_gkm": None, "accelerazione_0_100_s": 8.0, "autonomia_km": 700, "velocita_max_kmh": 220},
    {"id": 6, "marca": "Corvo", "modello": "T6", "motorizzazione": "2.0 Diesel", "consumo_misto_wltp_l100km": 6.0, "emissioni_co2_gkm": 150, "accelerazione_0_100_s": 9.0, "autonomia_km": 1000, "velocita_max_kmh": 200},
    {"id": 7, "marca": "Duna", "modello": None, "motorizzazione": "1.2 Petrol", "consumo_misto_wltp_l100km": 5.5, "emissioni_co2_gkm": 125, "accelerazione_0_100_s": 13.0, "autonomia_km": 650, "velocita_max_kmh": 160},
    {"id": None, "marca": "Aster", "modello": "X8", "motorizzazione": "1.4 Petrol", "consumo_misto_wltp_l100km": 6.5, "emissioni_co2_gkm": 140, "accelerazione_0_100_s": 10.0, "autonomia_km": 600, "velocita_max_kmh": 185},
    {"id": 9, "marca": None, "modello": "X9", "motorizzazione": "1.5 Hybrid", "consumo_misto_wltp_l100km": 4.0, "emissioni_co2_gkm": 90, "accelerazione_0_100_s": 10.5, "autonomia_km": 950, "velocita_max_kmh": 175},
    {"modello": "X10"},
    {"id": 3, "marca": "Borea", "modello": "H3", "motorizzazione": "1.8 Hybrid", "consumo_misto_wltp_l100km": 4.5, "emissioni_co2_gkm": 100, "accelerazione_0_100_s": 11.0, "autonomia_km": 900, "velocita_max_kmh": 170},
]
SPECS = [(1, "Aster", "E1", 201.0, 42000.0), (2, "Aster", "P2", 200.0, 39001.0), (3, "Borea", "H3", 101.0, 27000.0),
         (4, "Borea", "M4", 100.0, 18000.0), (5, "Corvo", "T5", 250.0, 51000.0), (7, "Duna", None, 75.0, 14000.0),
         (99, "Elmo", "Z9", 90.0, 16000.0)]


@pytest.fixture(scope="module")
def readings(spark):
    from autolake.sources.landing import parse_records
    lines = spark.createDataFrame([("f.json", i + 1, None, json.dumps(r)) for i, r in enumerate(LINES)],
                                  "source_file string, line_no int, landed_at timestamp, line string")
    return parse_records(lines, V.READING_FIELDS, keep_line=False).drop("line_no")


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame(SPECS, "id bigint, marca string, modello string, potenza_cv double, prezzo_base_eur double")


def test_silver_rows(readings, specs):
    rows = V.silver(readings, specs).orderBy("id").select("id", V.POWERTRAIN, V.ZERO_EMISSION, V.POWER_CLASS).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Elettrico", True, "Veloce"), (2, "PHEV", False, "Media"), (3, "Ibrido", False, "Media"),
        (3, "Ibrido", False, "Media"), (4, "Termico", False, "Lenta"), (5, "Termico", False, "Veloce"),
        (6, "Termico", False, "Veloce"), (7, "Termico", False, "Veloce")]


def test_quality_counts(readings, specs):
    from autolake.operators.quality import rule_metrics
    got = {r["rule_name"]: tuple(r)[1:] for r in rule_metrics(V.checked_rows(readings, specs), V.SILVER_RULES).collect()}
    assert got == {"id_valido": (11, 2, 8, 3), "marca valida": (11, 2, 8, 3)}


def test_report_by_powertrain(readings, specs):
    rows = [tuple(r) for r in summarize(V.silver(readings, specs), V.BY_POWERTRAIN).collect()]
    assert rows == [("Ibrido", 2, 101.0, 11.0, 27000.0, 4.5, None, 100.0),
                    ("Termico", 4, 175.0, 10.6, 34500.0, 5.9, None, 130.0),
                    ("PHEV", 1, 200.0, 7.5, 39001.0, 1.5, 17.0, 30.0),
                    ("Elettrico", 1, 201.0, 6.0, 42000.0, None, 15.0, 0.0)]


def test_report_by_brand(readings, specs):
    rows = [tuple(r) for r in summarize(V.silver(readings, specs), V.BY_BRAND).collect()]
    assert rows == [("Corvo", 2, 250.0, 8.5, 210.0, 51000.0), ("Aster", 2, 200.5, 6.8, 195.0, 40501.0),
                    ("Borea", 3, 100.7, 11.5, 168.3, 24000.0), ("Duna", 1, None, 13.0, 160.0, None)]


def test_report_by_power_class(readings, specs):
    rows = [tuple(r) for r in summarize(V.silver(readings, specs), V.BY_POWER_CLASS).collect()]
    assert rows == [("Veloce", 4, 225.5, 9.0, 190.0, 46500.0), ("Media", 3, 134.0, 9.8, 183.3, 31000.0),
                    ("Lenta", 1, 100.0, 12.5, 165.0, 18000.0)]


def test_emissions_report(spark, readings, scratch):
    path = f"{scratch}/raw"
    readings.write.parquet(path)
    rows = [tuple(r) for r in spark.sql(V.emissions_sql(path)).collect()]
    assert rows == [("Elettrico", 1, 0.0, 6.0, 400.0), ("PHEV", 1, 30.0, 7.5, 800.0),
                    ("Ibrido", 3, 96.7, 10.83, 917.0), ("Termico", 6, 132.5, 10.5, 740.0)]


def test_duplicate_sheet_key_multiplies_rows(readings, specs, spark):
    doubled = specs.unionByName(specs.where(F.col("id") == 1))
    assert V.silver(readings, doubled).count() == 9


def test_ties_sorted_by_key(spark):
    df = spark.createDataFrame([("b", 100.0), ("a", 100.0)], "marca string, potenza_cv double").withColumns(
        {"accelerazione_0_100_s": F.lit(1.0), "velocita_max_kmh": F.lit(1.0), "prezzo_base_eur": F.lit(1.0)})
    assert [r["marca"] for r in summarize(df, V.BY_BRAND).collect()] == ["a", "b"]
