"""Physical plans stay JVM-side, prune columns, and broadcast only a dimension proven small."""

from autolake.operators.enrich import lookup
from autolake.plans import jobs as J
from autolake.plans.vehicle_tables import consolidate


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_batch_plan(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (J.spec_lookup, J.quality_metrics, J.conform_numbers, J.malformed_line_audit,
                J.duplicate_readings_audit, J.enrich_as_of_landing, J.quantiles_by_powertrain):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(J.powertrain_power_matrix(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "vehicle_readings" in line and "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("velocita_max_kmh", "autonomia_km", "colore", "landed_at", "accelerazione_0_100_s"):
        assert unused not in read_schema
    assert "IsNotNull(id)" in scan and "IsNotNull(marca)" in scan


def test_small_sheet_is_broadcast_large_is_not(spark, data_dir):
    plan = _plan(J.spec_lookup(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    facts = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(50_000_000).selectExpr("id AS k", "id AS v")
    assert "SortMergeJoin" in _plan(lookup(facts.repartition(2), big, ["k"], ["v"]))


def test_sheet_is_never_collected_for_micro_batches_or_versions(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    stage = J.vehicle_stage(spark, tables, f"{scratch}/silver")
    assert "BroadcastExchange" not in _plan(stage.check(J.readings(spark, tables)))
    assert not [x for x in _plan(J.enrich_as_of_landing(spark, tables)).splitlines() if "BroadcastHashJoin" in x and "LeftOuter" in x]


def test_aggregations_are_partial_before_shuffle(spark, data_dir):
    plan = _plan(J.brand_powertrain_report(spark, f"{data_dir}/sf0.001"))
    assert "partial_avg" in plan or "partial_count" in plan
    stats = _plan(J.duplicate_readings_audit(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in stats or "partial_sum" in stats


def test_catalogue_sums_up_small_parts_of_the_readings(spark, data_dir):
    plan = _plan(consolidate(J.readings(spark, f"{data_dir}/sf0.001"))).splitlines()
    scan, first_sum = (max(i for i, x in enumerate(plan) if word in x) for word in ("FileScan", "HashAggregate"))
    assert any("Exchange hashpartitioning(_deal" in x for x in plan[first_sum:scan])
