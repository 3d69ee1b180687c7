"""Every batch job equals its DuckDB reference SQL, on the small tables and on the odd rows."""

import pytest

from autolake.plans import events as EV
from autolake.plans import jobs as J
from autolake.plans import reference_sql as S
from autolake.plans import vehicle_tables as T
from tests.oracle import close, duckdb_rows, normalized

# job, reference SQL, whether row order is part of the result
CASES = {
    "emissions_report": (J.emissions_report, S.EMISSIONS_REPORT, True),
    "report_by_powertrain": (J.report_by_powertrain, S.REPORT_BY_POWERTRAIN, True),
    "report_by_brand": (J.report_by_brand, S.REPORT_BY_BRAND, True),
    "report_by_power_class": (J.report_by_power_class, S.REPORT_BY_POWER_CLASS, True),
    "brand_powertrain_report": (J.brand_powertrain_report, S.BRAND_POWERTRAIN_REPORT, True),
    "zero_emission_share_by_brand": (J.zero_emission_share_by_brand, S.ZERO_EMISSION_SHARE_BY_BRAND, True),
    "quality_metrics": (J.quality_metrics, S.QUALITY_METRICS, False),
    "spec_lookup": (J.spec_lookup, S.SPEC_LOOKUP, False),
    "powertrain_class": (J.powertrain_class, S.POWERTRAIN_CLASS, False),
    "zero_emission_flag": (J.zero_emission_flag, S.ZERO_EMISSION_FLAG, False),
    "power_band": (J.power_band, S.POWER_BAND, False),
    "quality_gate": (J.quality_gate, S.QUALITY_GATE, False),
    "table_roundtrip": (J.table_roundtrip, S.TABLE_ROUNDTRIP, False),
    "raw_row_count": (J.raw_row_count, S.RAW_ROW_COUNT, False),
    "orphan_specs": (J.orphan_specs, S.ORPHAN_SPECS, False),
    "duplicate_spec_keys": (J.duplicate_spec_keys, S.DUPLICATE_SPEC_KEYS, False),
    "duplicate_readings_audit": (J.duplicate_readings_audit, S.DUPLICATE_READINGS, False),
    "hybrid_case_audit": (J.hybrid_case_audit, S.HYBRID_CASE_AUDIT, False),
    "quality_failures_by_file": (J.quality_failures_by_file, S.QUALITY_FAILURES_BY_FILE, False),
    "powertrain_power_matrix": (J.powertrain_power_matrix, S.POWERTRAIN_POWER_MATRIX, False),
    "spec_match_coverage": (J.spec_match_coverage, S.SPEC_MATCH_COVERAGE, False),
    "late_landing_files": (J.late_landing_files, S.LATE_LANDING_FILES, False),
    "current_specs": (J.current_specs, S.CURRENT_SPECS, False),
    "enrich_as_of_landing": (J.enrich_as_of_landing, S.ENRICH_AS_OF_LANDING, False),
    "event_type_report": (EV.event_type_report, S.EVENT_TYPE_REPORT, True),
    "event_quality_metrics": (EV.event_quality_metrics, S.EVENT_QUALITY_METRICS, False),
    "silver_vehicles": (J.silver_vehicles, S.SILVER_VEHICLES, False),
    "plausibility_audit": (J.plausibility_audit, S.PLAUSIBILITY_AUDIT, False),
    "spec_history": (J.spec_history, S.SPEC_HISTORY, False),
    "rejected_readings": (J.rejected_readings, S.REJECTED_READINGS, False),
    "near_spec_matches": (J.near_spec_matches, S.NEAR_SPEC_MATCHES, False),
    "late_spec_backfill": (J.late_spec_backfill, S.LATE_SPEC_BACKFILL, False),
    "vehicle_catalogue": (T.vehicle_catalogue, S.VEHICLE_CATALOGUE, False),
    "recovered_readings": (T.recovered_readings, S.RECOVERED_READINGS, False),
    "landing_file_profile": (J.landing_file_profile, S.LANDING_FILE_PROFILE, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, folder, name):
    job, sql, ordered = CASES[name]
    tables = f"{data_dir}/{folder}"
    cols, expected = duckdb_rows(tables, sql)
    result = job(spark, tables)
    got = result.select(*cols).collect()
    assert [c for c in result.columns if c != "ingested_at"] == cols
    a = normalized([tuple(r) for r in got], ordered)
    b = normalized(expected, ordered)
    assert len(a) == len(b)
    assert close(a, b, 1e-9), name
