"""Laws of the quality counts and summaries on random small inputs (hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from autolake.operators.quality import Rule, keep_valid, rule_metrics
from autolake.operators.summary import Mean, Summary, finish_partials, partial_sums, summarize

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from("abc")),
                          st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))), max_size=25)
RULES = [Rule("id ok", "id IS NOT NULL"), Rule("brand ok", "marca IS NOT NULL"), Rule("positive", "id > 0")]
SCHEMA = "id int, marca string, v double"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_gate_counts_obey_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    metrics = {r["rule_name"]: r for r in rule_metrics(df, RULES).collect()}
    passed = keep_valid(df, RULES).count()
    for m in metrics.values():
        assert m["n_passed"] + m["n_dropped"] == m["n_checked"] == len(rows)
        assert m["n_passed"] == passed
    assert metrics["id ok"]["n_dropped"] <= sum(m["n_failed"] for m in metrics.values())
    assert metrics["id ok"]["n_failed"] == sum(1 for r in rows if r[0] is None)
    assert metrics["positive"]["n_failed"] == sum(1 for r in rows if r[0] is None or r[0] <= 0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(0, 25))
def test_partial_sums_of_any_split_give_the_summary(spark, rows, cut):
    spec = Summary(by=("marca",), means=(Mean("m", "v", 1),), count_name="n")
    whole = spark.createDataFrame(rows, SCHEMA)
    parts = partial_sums(spark.createDataFrame(rows[:cut], SCHEMA), spec).unionByName(
        partial_sums(spark.createDataFrame(rows[cut:], SCHEMA), spec))
    direct = sorted((r["marca"] or "", r["n"], r["m"]) for r in summarize(whole, spec).collect())
    merged = sorted((r["marca"] or "", r["n"], r["m"]) for r in finish_partials(parts, spec).collect())
    assert [(k, n) for k, n, _ in direct] == [(k, n) for k, n, _ in merged]
    for (_, _, a), (_, _, b) in zip(direct, merged):
        assert (a is None and b is None) or abs(a - b) <= 0.1 + 1e-9
