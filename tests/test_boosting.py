"""Boosted trees: both ways of training agree, training goes on where it stopped, and planted signals are found."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import boosting
from riskfold.operators.boosting import BinnedRows, BoostParams, Fit
from riskfold.operators.metrics import exact_auc
from riskfold.operators.quantiles import exact_quantiles, feature_rows

NAMES = ["x1", "x2", "x3", "empty"]
PARAMS = BoostParams(step_size=0.2, max_depth=3, max_bins=16)


@pytest.fixture(scope="module")
def planted(spark):
    """Label 1 is likely where x1 is above 0.6, and where x2 is missing."""
    rng, rows = np.random.default_rng(5), []
    for k in range(1500):
        x1, x2, x3 = rng.random(3).tolist()
        gone = rng.random() < 0.2
        rows.append((k, int(rng.random() < (0.8 if x1 > 0.6 or gone else 0.1)), x1, None if gone else x2, x3, None))
    return spark.createDataFrame(rows, "k long, y int, x1 double, x2 double, x3 double, empty double")


@pytest.fixture(scope="module")
def binned(planted):
    keep = [F.col("y").cast("double").alias("label"), F.xxhash64("k").alias("draw"), boosting.held_out_bits(F.col("k") % 5 == 0, F.col("k") % 5 == 1).alias("valid")]
    rows = feature_rows(planted, keep, NAMES)
    edges = boosting.training_edges(rows, 4, PARAMS)
    return BinnedRows(boosting.bin_rows(rows, edges).cache(), edges)


def same(a, b):
    assert all(np.array_equal(getattr(a.trees, n), getattr(b.trees, n)) for n in ("feature", "cut", "missing_left", "value"))
    assert a.curve == pytest.approx(b.curve, abs=1e-12)


def test_spread_out_rows_give_the_same_models_as_one_task(binned, monkeypatch):
    monkeypatch.setattr(boosting, "_ROUNDS_A_STATE", 3)
    fits = [Fit(5, held_out=0, patience=2), Fit(4, held_out=1), Fit(2), Fit(3, columns=(0, 2))]
    alone = binned.fit(fits, PARAMS)
    spread = BinnedRows(binned.rows.repartition(3), binned.edges).fit(fits, PARAMS, alone_bytes=0)
    for a, b in zip(alone, spread, strict=True):
        same(a, b)
    assert set(np.unique(alone[3].trees.feature)) <= {-1, 0, 2}


def test_a_model_trained_along_with_others_equals_one_trained_by_itself(binned, monkeypatch):
    monkeypatch.setattr(boosting, "_ROUNDS_A_STATE", 3)
    fits = [Fit(4, held_out=0), Fit(50, follows=True)]
    _, along = binned.fit(fits, PARAMS, alone_bytes=0)
    assert 4 <= len(along.trees) < 50
    same(along, binned.fit([Fit(len(along.trees))], PARAMS)[0])
    assert len(binned.fit(fits, PARAMS)[1].trees) == 0


def test_rounds_are_ranked_alike_in_one_range_and_in_many(binned, monkeypatch):
    whole = binned.fit([Fit(3, held_out=0), Fit(3, held_out=1)], PARAMS)
    monkeypatch.setattr(boosting, "_ROWS_A_RANGE", 100)
    monkeypatch.setattr(boosting, "_BORDER_ROWS", 20)
    for a, b in zip(whole, binned.fit([Fit(3, held_out=0), Fit(3, held_out=1)], PARAMS, alone_bytes=0), strict=True):
        same(a, b)


def test_a_longer_run_continues_a_shorter_one(binned):
    short, long = (binned.fit([Fit(rounds, held_out=0)], PARAMS)[0] for rounds in (10, 20))
    same(short, boosting.Fitted(long.trees[:10], long.curve[:10]))


def test_early_stopping_and_scores(spark, planted, binned):
    (fitted,) = binned.fit([Fit(400, held_out=0, patience=20)], PARAMS)
    assert fitted.best_auc > 0.75 and fitted.best_auc == max(fitted.curve)
    assert len(fitted.trees) == len(fitted.curve) == min(fitted.best_round + 20, 400)
    nodes = boosting.node_table(spark, fitted.trees[: fitted.best_round], NAMES)
    trees = boosting.read_nodes(nodes, NAMES)
    scores = boosting.positive_probability(trees, feature_rows(planted, ["k"], NAMES), "k", "p").join(planted.where("k % 5 = 0"), "k")
    assert exact_auc(scores.withColumn("g", F.lit(1)), ["g"], "p", "y").first()["auc"] == pytest.approx(fitted.best_auc, abs=1e-9)
    counts = {r["feature"]: r["importance"] for r in boosting.split_counts(nodes).collect()}
    assert sum(counts.values()) == (trees.feature >= 0).sum() and counts["x1"] > 0 and "empty" not in counts


def test_missing_values_get_the_side_that_suits_them(planted, binned):
    (fitted,) = binned.fit([Fit(30)], PARAMS)
    means = boosting.positive_probability(fitted.trees, feature_rows(planted.where("x1 < 0.5"), ["k"], NAMES), "k", "p").join(planted, "k").groupBy(F.isnull("x2").alias("gone")).agg(F.avg("p").alias("p"))
    found = {r["gone"]: r["p"] for r in means.collect()}
    assert found[True] > 0.6 and found[False] < 0.3


def test_leaf_of_one_round_equals_the_formula(spark):
    rows = spark.createDataFrame([(float(i >= 6), i, 0, [float(i)]) for i in range(10)], "label double, draw long, valid long, features array<float>")
    params = BoostParams(max_depth=1, subsample=1.0, feature_subset=1.0, max_bins=10, step_size=1.0)
    edges = boosting.training_edges(rows, 1, params)
    (fitted,) = BinnedRows(boosting.bin_rows(rows, edges), edges).fit([Fit(1)], params)
    # Every row has a gradient of 0.5 and a second derivative of 0.25.
    assert fitted.trees.cut[0, 0] == 5.0
    assert fitted.trees.value[0].tolist() == pytest.approx([-1 / 3.5, -3 / 2.5, 2 / 2.0], abs=1e-5)


def test_quantiles_equal_a_sort(spark):
    rng = np.random.default_rng(3)
    columns = [rng.normal(size=500), np.where(rng.random(500) < 0.4, np.nan, rng.integers(-3, 3, 500)), np.full(500, np.nan), np.append(np.zeros(499), 1e30), -np.exp(20 * rng.normal(size=500)), np.full(500, -0.0)]
    values = np.stack(columns, axis=1).astype(np.float32)
    rows = spark.createDataFrame([(v.tolist(),) for v in values], "features array<float>").repartition(4)
    for own, found in zip(values.T, exact_quantiles(rows, values.shape[1], 10), strict=True):
        own = np.sort(own[~np.isnan(own)])
        assert found.tolist() == sorted({float(own[-(-k * len(own) // 10) - 1]) for k in range(1, 10)} if len(own) else set())


def test_features_counted_together_have_their_own_sums():
    rng, sizes = np.random.default_rng(8), [3, 65, 2, 7, 64, 3]
    bins = np.stack([rng.integers(0, size, 6000) for size in sizes], axis=1).astype(np.uint8)
    weights, rows = rng.integers(-1000, 1000, (2, 6000)).astype(float), np.flatnonzero(rng.random(6000) < 0.5)
    drawn = np.array([True, True, False, True, True, True])
    counter = boosting.Counter(bins, sizes)
    assert len(counter.shared) < len(sizes)
    expected = [[np.bincount(bins[rows, f], w[rows], 65) for f in np.flatnonzero(drawn)] for w in weights]
    assert np.array_equal(counter.sums(rows, weights, drawn), expected)
