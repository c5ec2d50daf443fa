"""Stores split by key, and statistics that are brought up to date with new rows alone."""

import pytest
from pyspark.sql import functions as F

from riskfold.operators.partial_stats import finish_stats, merge_partials, partial_stats
from riskfold.operators.rollups import multi_stat_rollup
from riskfold.plans.feature_store_jobs import store_feature_matrix, upsert_feature_matrix
from riskfold.plans.history_statistics import LOAN_SNAPSHOTS, PAYMENTS, add_delivery, history_statistics
from riskfold.plans import feature_matrix as fm
from riskfold.sources.keyed_store import KeyedStore, StoreChanged
from riskfold.sources.tables import load_credit_tables
from tests.frames import assert_same_rows
from tests.tables import tables

STATS = ("sum", "mean", "max", "min", "std", "count")


def pairs(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=str)


def test_a_merge_writes_only_the_buckets_of_changed_keys(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "k", buckets=16)
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    first = store.write({"t": rows, "other": rows})
    fresh = spark.createDataFrame([(7, "new"), (7, "newer")], "k long, v string")
    second = store.merge(first, fresh, {"t": fresh})
    moved = [b for b in first.folders["t"] if first.folders["t"][b] != second.folders["t"][b]]
    assert len(first.folders["t"]) == 16 and len(moved) == 1
    assert second.folders["other"] == first.folders["other"]
    expected = [(k, "old") for k in range(200) if k != 7] + [(7, "new"), (7, "newer")]
    assert pairs(store.read(store.latest(), "t")) == sorted(expected, key=str)
    # The state before stays readable.
    assert store.read(first, "t").where("v = 'old'").count() == 200


def test_null_keys_dropped_keys_and_empty_tables(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "k", buckets=4)
    schema = "k long, v string"
    state = store.write({"t": spark.createDataFrame([], schema)})
    assert store.read(state, "t").count() == 0
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (2, "c")], schema)
    state = store.merge(state, rows, {"t": rows})
    changed = spark.createDataFrame([(None,), (2,)], "k long")
    state = store.merge(state, changed, {"t": spark.createDataFrame([(None, "z")], schema)})
    assert pairs(store.read(state, "t")) == [(1, "b"), (None, "z")]
    assert store.merge(state, changed.limit(0), {"t": rows.limit(0)}).folders == state.folders


def test_a_stopped_merge_leaves_the_old_state_and_a_late_one_fails(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "k", buckets=4)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    state = store.write({"t": rows})
    broken = rows.withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.merge(state, rows, {"t": broken})
    assert pairs(store.read(store.latest(), "t")) == [(1, "a"), (2, "b")]
    store.merge(state, rows, {"t": rows})
    with pytest.raises(StoreChanged):
        store.merge(state, rows, {"t": rows})


def test_merged_states_equal_a_rollup_of_all_rows(spark):
    schema = "k long, x double, n long, s string"
    # Key 2 has NULLs alone, key 3 in one part only; large values show lost digits.
    a = [(1, 1e9 + 1, 1, "a"), (1, 1e9 + 2, None, "b"), (2, None, None, None), (3, None, 5, "a"), (None, 4.0, 1, "c"), (5, 2.0, 2, "x")]
    b = [(1, 1e9 + 4, 7, "a"), (2, None, None, None), (3, 8.0, 5, None), (4, 2.5, 1, "q"), (None, 6.0, 2, "d")]
    a, b = (spark.createDataFrame(rows, schema) for rows in (a, b))
    merged = merge_partials(*(partial_stats(x, "k", ["x", "n"], distinct=["s"]) for x in (a, b)), "k")
    stats = {"x": STATS, "n": STATS}
    got = finish_stats(merged, "k", stats, "rows").toPandas()
    expected = multi_stat_rollup(a.union(b), "k", stats, "rows").toPandas()
    assert_same_rows(got, expected)
    distinct = {r["k"]: r["s_approx_distinct"] for r in finish_stats(merged, "k", {"s": ["approx_distinct"]}).collect()}
    assert distinct == {1: 2, 2: 0, 3: 1, 4: 1, 5: 1, None: 2}


@pytest.mark.parametrize("history, table, day", [(PAYMENTS, "installments_payments", "DAYS_INSTALMENT"), (LOAN_SNAPSHOTS, "pos_cash_balance", "MONTHS_BALANCE")])
def test_deliveries_add_up_and_count_once(spark, data_root, tmp_path, history, table, day):
    rows = getattr(load_credit_tables(spark, f"{data_root}/odd"), table)
    border = rows.approxQuantile(day, [0.8], 0.01)[0]
    late = F.coalesce(F.col(day) > border, F.lit(True))
    root = str(tmp_path)
    assert add_delivery(spark, root, history, "first", rows.where(~late))
    assert add_delivery(spark, root, history, "second", rows.where(late))
    assert not add_delivery(spark, root, history, "second", rows.where(late))
    assert add_delivery(spark, root, history, "nothing", rows.limit(0))
    expected = multi_stat_rollup(history.rows(rows), "SK_ID_CURR", history.stats, history.row_count_name)
    assert_same_rows(history_statistics(spark, root, history).toPandas(), expected.toPandas(), abs_tol=1e-6)


def test_one_changed_applicant_rewrites_one_bucket_of_the_matrix(spark, data_root, tmp_path):
    t = load_credit_tables(spark, f"{data_root}/sf0.001")
    root = str(tmp_path)
    store_feature_matrix(spark, t, root)
    store = KeyedStore(spark, f"{root}/matrix", "SK_ID_CURR")
    before = store.latest()
    one = t.bureau.select(F.min("SK_ID_CURR")).first()[0]
    debt = F.col("AMT_CREDIT_SUM_DEBT")
    now = t.replace(bureau=t.bureau.withColumn("AMT_CREDIT_SUM_DEBT", F.when(F.col("SK_ID_CURR") == one, F.coalesce(debt, F.lit(0.0)) + 100).otherwise(debt)))
    got = upsert_feature_matrix(spark, now, root)
    after = store.latest()
    assert sum(after.folders["rows"][b] != f for b, f in before.folders["rows"].items()) == 1
    expected = fm.feature_matrix_long(now)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_the_matrix_is_stored_with_one_row_per_applicant(spark, tmp_path):
    t = tables(spark, application_train=[{"SK_ID_CURR": 1}, {"SK_ID_CURR": 2}], application_test=[{"SK_ID_CURR": 3}])
    root = str(tmp_path)
    store = KeyedStore(spark, f"{root}/matrix", "SK_ID_CURR")
    assert store_feature_matrix(spark, t, root).count() == 3 * len(fm.FEATURES)
    assert store.read(store.latest(), "rows").count() == 3
    # A store that still has a row per feature is written anew.
    store.write({"rows": fm.feature_matrix_long(t)})
    assert upsert_feature_matrix(spark, t, root).count() == 3 * len(fm.FEATURES)
    assert store.read(store.latest(), "rows").count() == 3
