"""Replayed batches, change detection, large dictionaries, column transforms, and the model jobs' results."""

import dataclasses
import os
import tempfile

import pytest
from pyspark.ml.feature import IDF, PCA, HashingTF, Tokenizer
from pyspark.sql import functions as F

from riskfold.operators.encoders import apply_dictionary, fit_ordinal_dictionary
from riskfold.plans import feature_matrix
from riskfold.plans import feature_store_jobs as store
from riskfold.plans import scoring_jobs as jobs
from riskfold.plans.credit_features import approx_distinct_credit_types
from riskfold.plans.feature_store_jobs import applicant_signatures
from riskfold.plans.pipeline import column_transform, feature_pipeline
from tests.tables import tables


def test_a_value_that_moves_to_an_empty_column_changes_the_signature(spark):
    signature = lambda **row: applicant_signatures(tables(spark, bureau=[{"SK_ID_CURR": 1, "SK_ID_BUREAU": 5, **row}])).where("table_name = 'bureau'").first()
    assert signature(AMT_CREDIT_SUM=7.0)["row_hash"] != signature(AMT_CREDIT_SUM_DEBT=7.0)["row_hash"]


def test_a_dictionary_of_many_values_codes_like_a_small_one(spark):
    rows = spark.range(120_000).select("id", F.format_string("v%07d", "id").alias("c")).union(spark.createDataFrame([(-1, None)], "id long, c string"))
    coded = apply_dictionary(rows, fit_ordinal_dictionary(rows, ["c"]), ["c"])
    assert coded.where("c != id + 1").count() == 0 and coded.count() == 120_001


def test_refresh_reports_the_named_blocks_on_an_empty_and_a_full_store(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="refresh-test-")
    monkeypatch.setattr(store, "store_root", lambda *_: folder)
    monkeypatch.setattr(feature_matrix, "BLOCK_NAMES", ("affordability_ratios", "goods_price"))
    for _ in range(2):
        report = store.feature_block_refresh(spark, sf001, ["goods_price"]).collect()
        assert [r["block_name"] for r in report if r["recomputed"]] == ["goods_price"] and len(report) == 2


def test_approximate_distinct_types_are_close(spark):
    types = [{"SK_ID_CURR": 1, "CREDIT_TYPE": f"type {i % 2000}"} for i in range(3000)] + [{"SK_ID_CURR": 2, "CREDIT_TYPE": None}]
    t = tables(spark, application_train=[{"SK_ID_CURR": 1}, {"SK_ID_CURR": 2}, {"SK_ID_CURR": 3}], bureau=types)
    found = {r[0]: r[1] for r in approx_distinct_credit_types(t).collect()}
    assert abs(found[1] - 2000) <= 4 * 0.02 * 2000 and found[2] == found[3] == 0


def test_column_transform_keeps_nulls_and_takes_any_stage(spark):
    rows = spark.createDataFrame(
        [(1, "train", 1.0, "red fox"), (2, "train", 3.0, "red hen"), (3, "train", None, "old fox den"), (4, "test", 5.0, "red den"), (5, "test", None, "")],
        "SK_ID_CURR long, split string, a double, text string",
    )
    text = [Tokenizer(inputCol="text", outputCol="words"), HashingTF(inputCol="words", outputCol="tf", numFeatures=32), IDF(inputCol="tf", outputCol="idf"), PCA(k=2, inputCol="idf", outputCol="parts")]
    step = feature_pipeline(lambda df: df.withColumn("a", F.col("a") * 2), lambda df: column_transform(df, [(["a"], "standard"), (["a"], "min_max"), (["text"], text)]))
    found = {r["SK_ID_CURR"]: r for r in step(rows).collect()}
    assert [found[i]["a_min_max"] for i in range(1, 6)] == [0.0, 1.0, None, 2.0, None]
    assert found[3]["a_standard"] is None and found[1]["a_standard"] == pytest.approx(-(0.5**0.5))
    assert all(len(found[i]["parts"]) == 2 for i in found)


@pytest.fixture(scope="module")
def small_job(spark):
    """The full job with few rounds and folds."""
    patch = pytest.MonkeyPatch()
    patch.setattr(jobs, "FULL_JOB", dataclasses.replace(jobs.FULL_JOB, max_rounds=6, holdout_max_rounds=6, patience=3, n_folds=2))
    yield
    patch.undo()


def test_model_queries_agree_with_each_other(spark, sf001, small_job):
    rows = lambda query: query(spark, sf001).toPandas()
    labelled = spark.read.parquet(f"{sf001}/application_train.parquet").count()
    new = set(spark.read.parquet(f"{sf001}/application_test.parquet").toPandas()["SK_ID_CURR"])
    predictions, again = rows(jobs.full_scoring_job), rows(jobs.batch_score)
    assert set(predictions["SK_ID_CURR"]) == new and predictions["TARGET"].between(0, 1).all()
    both = predictions.merge(again, on="SK_ID_CURR")
    assert len(both) == len(new) and (both["TARGET_x"] - both["TARGET_y"]).abs().max() < 1e-12
    holdout, curve = rows(jobs.holdout_validate).iloc[0], rows(jobs.holdout_auc_curve)
    assert holdout["n_fit"] + holdout["n_holdout"] == labelled
    assert holdout["auc"] == pytest.approx(curve["auc"].max())
    folds, oof = rows(jobs.cross_validate), rows(jobs.oof_predictions)
    assert len(folds) == 2 and len(oof) == oof["SK_ID_CURR"].nunique() == labelled
    assert len(rows(jobs.cross_validation_summary)) == 1 and len(rows(jobs.boosted_train)) >= 1
    importance, top = rows(jobs.feature_importance), rows(jobs.top_feature_report)
    assert (importance.iloc[:, 1] > 0).all() and len(top) == min(jobs.FULL_JOB.top_k, len(importance))
