"""Streams equal their batch versions across restarts; the block store resumes and refreshes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from riskfold.sources.feature_store import BlockDef, materialize
from riskfold.sources.ingest import SchemaMismatch, ingest_tables
from riskfold.sources.schemas import INSTALLMENTS_PAYMENTS


def _write(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def _files(folder):
    return os.path.join(folder, "files")


def test_block_store_resumes_after_a_failed_block(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    calls = []

    def block(name, fail=False):
        def compute():
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return spark.createDataFrame([(1, name)], "k long, v string")
        return compute

    defs = [BlockDef("a", block("a"), "1", lambda: "f"), BlockDef("b", block("b", fail=True), "1", lambda: "f"),
            BlockDef("c", block("c"), "1", lambda: "f")]
    with pytest.raises(RuntimeError):
        materialize(spark, root, defs)
    assert calls == ["a", "b"]
    calls.clear()
    defs[1] = BlockDef("b", block("b"), "1", lambda: "f")
    out = materialize(spark, root, defs)
    assert calls == ["b", "c"] and not out["a"][1] and out["b"][1] and out["c"][1]
    calls.clear()
    out = materialize(spark, root, [BlockDef("a", block("a"), "1", lambda: "changed"), *defs[1:]], force=["c"])
    assert calls == ["a", "c"] and not out["b"][1]


def test_ingest_rejects_drifted_schema_and_stores_nan_as_null(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    good = spark.createDataFrame(
        [(1, 2, 1.0, 3, -5.0, float("nan"), 10.0, 10.0), (1, 2, 1.0, 3, -5.0, float("nan"), 10.0, 10.0)],
        INSTALLMENTS_PAYMENTS,
    )
    good.write.parquet(os.path.join(root, "good"))
    out = ingest_tables(spark, {"installments_payments": os.path.join(root, "good")},
                        {"installments_payments": INSTALLMENTS_PAYMENTS}, os.path.join(root, "stored"))
    assert out.collect()[0]["n_rows"] == 2
    stored = spark.read.parquet(os.path.join(root, "stored", "installments_payments"))
    assert stored.where(F.col("DAYS_ENTRY_PAYMENT").isNull()).count() == 2
    bad = good.withColumn("NUM_INSTALMENT_NUMBER", F.col("NUM_INSTALMENT_NUMBER").cast("string"))
    bad.write.parquet(os.path.join(root, "bad"))
    with pytest.raises(SchemaMismatch, match="bad"):
        ingest_tables(spark, {"installments_payments": os.path.join(root, "bad")},
                      {"installments_payments": INSTALLMENTS_PAYMENTS}, os.path.join(root, "stored2"))
    assert not os.path.exists(os.path.join(root, "stored2"))


def test_csv_read_checks_header_and_types(spark):
    from riskfold.sources.ingest import read_declared
    from riskfold.sources.schemas import BUREAU

    root = tempfile.mkdtemp(prefix="csv-test-")
    good = os.path.join(root, "bureau.csv")
    with open(good, "w") as f:
        f.write(",".join(BUREAU.fieldNames()) + "\n")
        f.write("1,10,Active,currency_1,-100,0,,,,0,5.5,,Consumer credit,-3\n")
    df = read_declared(spark, good, BUREAU, fmt="csv")
    row = df.first()
    assert row["SK_ID_BUREAU"] == 10 and row["AMT_CREDIT_SUM"] == 5.5 and row["DAYS_ENDDATE_FACT"] is None
    bad = os.path.join(root, "bad.csv")
    with open(bad, "w") as f:
        f.write("SK_ID_CURR,OTHER\n1,2\n")
    with pytest.raises(SchemaMismatch, match="bad.csv"):
        read_declared(spark, bad, BUREAU, fmt="csv")


def test_one_hot_encode_rows(spark):
    from riskfold.operators.encoders import one_hot_encode

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "k long, c string")
    got = {r["k"]: (r["c_a"], r["c_b"]) for r in one_hot_encode(df, "c", ["a", "b"]).collect()}
    assert got == {1: (1, 0), 2: (0, 0), 3: (0, 0)}


def test_sql_feature_step_attaches_by_key_and_rejects_repeats(spark):
    from riskfold.plans.pipeline import sql_feature_step

    base = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    hist = spark.createDataFrame([(1, 5.0), (1, 7.0), (3, 1.0)], "SK_ID_CURR long, x double")
    out = sql_feature_step(spark, base, "SELECT SK_ID_CURR, sum(x) AS s FROM {h} GROUP BY SK_ID_CURR", h=hist)
    assert {r["SK_ID_CURR"]: r["s"] for r in out.collect()} == {1: 12.0, 2: None}
    repeated = sql_feature_step(spark, base, "SELECT SK_ID_CURR, x FROM {h}", h=hist)
    with pytest.raises(Exception, match="more than once"):
        repeated.count()


def test_column_transform_fits_on_training_rows_only(spark):
    from riskfold.plans.pipeline import column_transform

    rows = [(1, "train", 1.0, None), (2, "train", 3.0, 4.0), (3, "train", 5.0, 8.0),
            (4, "test", 100.0, None), (5, "test", 3.0, 2.0)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, split string, a double, b double")
    out = column_transform(df, [(["a"], "standard"), (["b"], "impute_median"), (["a"], "min_max"), (["b"], "passthrough")])
    assert out.columns == ["SK_ID_CURR", "split", "a_standard", "b_impute_median", "a_min_max", "b"]
    got = {r["SK_ID_CURR"]: r for r in out.collect()}
    assert got[2]["a_standard"] == pytest.approx(0.0)
    assert got[4]["a_standard"] == pytest.approx((100.0 - 3.0) / 2.0)
    assert got[4]["a_min_max"] == pytest.approx((100.0 - 1.0) / 4.0)
    assert got[1]["b_impute_median"] == pytest.approx(4.0) and got[4]["b_impute_median"] == pytest.approx(4.0)
    assert got[5]["b"] == 2.0
