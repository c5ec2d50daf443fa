"""Feature steps, drift, importance changes and text directions against plain versions of the same rules."""

import csv
import glob
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import text_svd
from riskfold.operators.drift import population_stability
from riskfold.operators.text import term_counts
from riskfold.plans import feature_steps as fs
from riskfold.plans import scoring_jobs as jobs
from tests.tables import tables


@pytest.fixture
def given(spark):
    t = tables(spark, application_train=[{"SK_ID_CURR": i, "TARGET": i % 2} for i in (1, 2)], application_test=[{"SK_ID_CURR": 3}])
    people = spark.createDataFrame([(1, "train", 1, 0), (2, "train", 0, 1), (3, "test", None, None)], "SK_ID_CURR long, split string, TARGET int, fold int")
    return fs.StepInputs(people, t, lambda name: None)


def step(name, rows, schema):
    return fs.FeatureStep(name, lambda given: given.applicants.sparkSession.createDataFrame(rows, f"SK_ID_CURR long, {schema}"))


def matrix(given, *steps):
    found = fs.build_matrix(given, steps).collect()
    assert len(found) == len({(r["SK_ID_CURR"], r["feature"]) for r in found})
    return {(r["SK_ID_CURR"], r["feature"]): r["value"] for r in found}


def test_steps_can_be_left_out_reordered_and_clash(given):
    first = step("first", [(1, 1, 5.0), (2, 2, None)], "a int, split double")
    second = step("second", [(1, 10.0), (3, 30.0), (9, 90.0)], "`a` double")
    odd = step("odd", [(2, 7)], "`x.y` int")
    folds = fs.FeatureStep("folds", lambda given: given.applicants.select("SK_ID_CURR", F.col("fold").alias("own_fold"), F.col("TARGET").alias("own_label")))
    both = matrix(given, first, second, odd, folds)
    assert [both[i, "a"] for i in (1, 2, 3)] == [10.0, None, 30.0]
    assert [both[i, "split"] for i in (1, 2, 3)] == [5.0, None, None] and both[2, "x.y"] == 7.0
    assert [both[i, "own_fold"] for i in (1, 2, 3)] == [0.0, 1.0, None]
    assert [matrix(given, second, first)[i, "a"] for i in (1, 2, 3)] == [1.0, 2.0, None]
    assert matrix(given, first, second, folds) == {k: v for k, v in both.items() if k[1] != "x.y"}
    assert matrix(given) == {}
    with pytest.raises(Exception, match="step twice returned an applicant more than once"):
        matrix(given, step("twice", [(1, 1), (1, 2)], "a int"))


def test_a_longer_list_of_steps_needs_no_longer_chain_of_joins(given):
    def joins(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        return (node.nodeName() == "Join") + max(map(joins, below), default=0)

    steps = [step(f"step {i}", [(1, float(i))], f"f{i} double") for i in range(6)]
    depth = [joins(fs.build_matrix(given, steps[:n])._jdf.queryExecution().analyzed()) for n in (1, 6)]
    assert depth == [1, 1]
    assert matrix(given, *steps)[1, "f5"] == 5.0


def test_drift_equals_the_formula(spark):
    rng = np.random.default_rng(1)
    before = np.stack([rng.normal(size=400), np.where(rng.random(400) < 0.3, np.nan, rng.integers(0, 3, 400)), np.full(400, np.nan), np.append(np.ones(399), 1e9)], axis=1).astype(np.float32)
    after = np.stack([rng.normal(1, 2, size=90), rng.integers(0, 5, 90), np.where(rng.random(90) < 0.5, np.nan, 1), np.ones(90)], axis=1).astype(np.float32)
    rows = spark.createDataFrame([(False, v.tolist()) for v in before] + [(True, v.tolist()) for v in after], "after boolean, features array<float>").repartition(3)
    found = {r["feature"]: r["psi"] for r in population_stability(rows, "abcd").collect()}
    for name, old, new in zip("abcd", before.T, after.T, strict=True):
        held = np.sort(old[~np.isnan(old)])
        edges = sorted({held[math.ceil(k * len(held) / 10) - 1] for k in range(1, 10)}) if len(held) else []
        place = lambda v: -1 if np.isnan(v) else sum(v > e for e in edges)
        p, q = (Counter(map(place, side)) for side in (old, new))
        shares = [(max(p[b] / len(old), 1e-4), max(q[b] / len(new), 1e-4)) for b in range(-1, len(edges) + 1)]
        assert found[name] == pytest.approx(sum((y - x) * math.log(y / x) for x, y in shares), rel=1e-9)
    same = population_stability(rows.where("not after").unionByName(rows.where("not after").withColumn("after", F.lit(True))), "abcd")
    assert all(r["psi"] == 0 for r in same.collect())
    assert all(r["psi"] is None for r in population_stability(rows.where("after"), "abcd").collect())


def test_text_directions_equal_numpy_and_score_new_texts(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words[i % 3 * 15 : i % 3 * 15 + 30], 25)).upper() for i in range(80)] + [None, "", "the of and", "unique unheard"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = term_counts(docs, "doc_id", "text").cache()
    model = text_svd.fit_text_svd(counts.where("doc_id < 60 or doc_id > 79"), 64, "doc_id")
    applied = text_svd.apply_text_svd(docs, counts, spark.read.parquet(model), "doc_id")
    # Pairs are added up by document before they are exchanged.
    assert "Window" not in applied._jdf.queryExecution().executedPlan().toString()
    found = {r["doc_id"]: (r["svd_1"], r["svd_2"]) for r in applied.collect()}
    bags = [Counter(re.findall(r"\w\w+", (t or "").lower())) for t in texts]
    train = bags[:60] + bags[80:]
    terms = [w for w in words if sum(w in b for b in train) >= 2]
    weights = np.array([[b[w] * (1 + math.log(65 / (1 + sum(w in o for o in train)))) for w in terms] for b in bags])
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    directions = np.linalg.svd(weights[[*range(60), *range(80, 84)]])[2][:2]
    directions *= np.sign(directions[np.arange(2), np.abs(directions).argmax(axis=1)])[:, None]
    assert np.abs(np.array([found[i] for i in range(len(texts))]) - weights @ directions.T).max() < 1e-7
    assert found[80] == found[81] == found[82] == (0.0, 0.0)


def test_reports_are_written_in_order(spark, tmp_path):
    from datetime import datetime

    importance = [("b", 5), ("a", 5), ("z", 9), ("c", 1)]
    spark.createDataFrame(importance, "feature string, importance long").write.parquet(f"{tmp_path}/importance")
    spark.createDataFrame([(7, 0.25)], "SK_ID_CURR long, TARGET double").write.parquet(f"{tmp_path}/predictions")
    jobs._write_reports(spark, str(tmp_path), datetime(2020, 1, 2, 3, 4, 5), 0.75, 3)
    rows = lambda name: [r for f in glob.glob(f"{tmp_path}/reports/{name}_20200102T030405Z_auc0.75000/*.csv") for r in csv.reader(open(f))]
    assert rows("top_features") == [["rank", "feature", "importance"], ["1", "z", "9"], ["2", "a", "5"], ["3", "b", "5"]]
    assert [r[0] for r in rows("feature_importance")] == ["feature", "a", "b", "c", "z"]
    assert rows("predictions") == [["SK_ID_CURR", "TARGET"], ["7", "0.25"]]
