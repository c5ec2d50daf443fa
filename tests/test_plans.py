"""Physical plans of the per-applicant queries: no Python UDFs, no cartesian products,
no single-partition exchanges over applicant or history rows, and pruned scans."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskfold.operators.rollups import attach_aggregate, multi_stat_rollup
from riskfold.operators.scaling import robust_scale
from riskfold.plans import credit_encodings as ce
from riskfold.plans import credit_features as cf
from riskfold.plans import feature_matrix as fm

BLOCKS = {
    "applicant_profile": cf.applicant_profile_query,
    "applicant_categories": ce.applicant_categories_query,
    "bureau_exposure": cf.bureau_exposure_query,
    "sales_channel_size": cf.sales_channel_size_query,
    "loan_current_status": cf.loan_current_status_query,
    "repayment_behaviour": cf.repayment_behaviour_query,
    "stratified_folds": ce.stratified_folds_query,
    "feature_matrix": fm.feature_matrix_query,
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition")


@pytest.mark.parametrize("name", sorted(BLOCKS))
def test_plan_shape(spark, sf001, name):
    plan = BLOCKS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = cf.repayment_behaviour_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    payments = [s for s in scans if "AMT_INSTALMENT" in s]
    assert payments and all("NUM_INSTALMENT_NUMBER" not in s and "SK_ID_PREV" not in s for s in payments)


@pytest.mark.parametrize("query", [fm.standard_scale_features_query, fm.min_max_scale_features_query, fm.robust_scale_features_query])
def test_scaling_moves_no_rows(spark, sf001, query):
    assert "Exchange" not in query(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_target_encoding_joins_once_per_column(spark, sf001):
    plan = ce.oof_target_encode_query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") <= len(cf.CATEGORY_COLUMNS) + 2  # two joins attach the folds


def test_robust_scaling_is_close_to_exact_quantiles(spark):
    rows = spark.range(10_001).select(
        F.lit("train").alias("split"), (F.col("id") * 7919 % 10_001).alias("a"), F.lit(3).alias("same"), F.lit(None).cast("int").alias("none")
    )
    other = spark.createDataFrame([("test", 20_000, 5, 1), ("test", None, None, None)], "split string, a long, same int, none int")
    found = robust_scale(rows.withColumn("x", F.col("a")).unionByName(other.withColumn("x", F.col("a"))), ["a", "same", "none"])
    assert found.where("abs(a - (x - 5000) / 5000) > 0.002").count() == 0
    assert [tuple(r) for r in found.where("split = 'test'").select("same", "none").collect()] == [(2.0, None), (None, None)]
    assert found.where("x is null and a is null").count() == 1


rows_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))), max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_rollup_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k long, x double")
    keys = spark.createDataFrame([(k,) for k in range(1, 8)], "k long")
    got = {r["k"]: r for r in attach_aggregate(keys, multi_stat_rollup(df, "k", {"x": ("sum", "mean", "count")}, "n"), "k").collect()}
    assert len(got) == 7
    for k in range(1, 8):
        xs = [x for kk, x in rows if kk == k]
        vals = [x for x in xs if x is not None]
        r = got[k]
        if not xs:
            assert r["x_sum"] is None and r["n"] is None
            continue
        assert r["n"] == len(xs) and r["x_count"] == len(vals)
        assert r["x_sum"] == pytest.approx(sum(vals), rel=1e-9, abs=1e-6)
        assert (r["x_mean"] is None) == (not vals)


status_strategy = st.sampled_from(["Active", "Completed", "Signed", "Active ", None])
loan_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 3), st.one_of(st.none(), st.integers(-4, -1)), status_strategy),
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=loan_rows)
def test_latest_row_matches_brute_force(spark, rows):
    from riskfold.operators.rollups import latest_row_per_key

    df = spark.createDataFrame(rows, "loan long, owner long, month long, status string")
    got = {r["loan"]: (r["month"], r["status"], r["owner"]) for r in latest_row_per_key(df, "loan", "month", ["status"]).collect()}
    expected = {}
    for loan in {r[0] for r in rows}:
        cands = [r for r in rows if r[0] == loan and r[2] is not None]
        if not cands:
            continue
        best = min(cands, key=lambda r: (-r[2], r[3] is None, r[3] or "", r[1]))
        expected[loan] = (best[2], best[3], best[1])
    assert got == expected
