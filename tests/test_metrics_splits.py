"""AUC against brute-force pair counting; folds, holdout and out-of-fold encoding laws."""

import random

import pytest
from pyspark.sql import functions as F

from riskfold.operators.encoders import oof_target_encode
from riskfold.operators.metrics import binned_auc_of_columns, exact_auc, exact_auc_of_columns
from riskfold.operators.splits import holdout_split, stratified_folds


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 20)) if rng.random() > 0.05 else None, int(rng.random() < 0.3)) for g in "ab" for _ in range(300)]
    rows += [("c", 1.0, 1), ("c", 2.0, 1)]  # one class only
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r for r in exact_auc(df, ["g"], "s", "y").collect()}
    for g in "ab":
        pairs = [(s, y) for gg, s, y in rows if gg == g and s is not None]
        assert got[g]["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)
        assert got[g]["n_rows"] == len(pairs) and got[g]["n_positive"] == sum(y for _, y in pairs)
    assert got["c"]["auc"] is None


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(20000):
        y = int(rng.random() < 0.1)
        rows.append((y, rng.gauss(0.5 * y, 1.0), rng.random()))
    df = spark.createDataFrame(rows, "TARGET int, a double, b double")
    exact = {r["feature"]: r["auc"] for r in exact_auc_of_columns(df, ["a", "b"], "TARGET").collect()}
    binned = {r["feature"]: r for r in binned_auc_of_columns(df, ["a", "b"], "TARGET").collect()}
    for f in ("a", "b"):
        assert abs(binned[f]["auc"] - exact[f]) <= 0.005
        assert binned[f]["n_rows"] == 20000


def test_stratified_folds_balance_and_stability(spark):
    rows = [(k, int(k % 13 == 0)) for k in range(1, 3001)]
    df = spark.createDataFrame(rows, "k long, y int")
    a = stratified_folds(df, "k", "y", 7, 1337)
    b = stratified_folds(df.repartition(5).orderBy(F.rand(1)), "k", "y", 7, 1337)
    sizes = a.groupBy("y", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["y"] == label]
        assert len(counts) == 7 and max(counts) - min(counts) <= 1
    assert a.select("k", "fold").exceptAll(b.select("k", "fold")).count() == 0


def test_holdout_share_and_independence(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "k")
    a = holdout_split(df, "k")
    share = a.where("split = 'holdout'").count() / 20000
    assert 0.19 <= share <= 0.21
    small = holdout_split(df.where("k <= 100"), "k")
    assert small.exceptAll(a.where("k <= 100")).count() == 0


def test_oof_encoding_never_sees_own_fold(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["x", "y", None]), int(rng.random() < 0.4), i % 3, "train") for i in range(60)]
    rows += [(100, "x", None, None, "test"), (101, "zz", None, None, "test")]
    schema = "k long, c string, y int, fold int, split string"
    df = spark.createDataFrame(rows, schema)
    got = {r["k"]: r["c_te"] for r in oof_target_encode(df, "k", ["c"], "y", "fold").collect()}
    train = [r for r in rows if r[4] == "train"]
    for k, c, _, f, _ in train:
        others = [y for _, cc, y, ff, _ in train if cc == c and ff != f]
        assert got[k] == (pytest.approx(sum(others) / len(others)) if others else None)
    xs = [y for _, cc, y, _, _ in train if cc == "x"]
    assert got[100] == pytest.approx(sum(xs) / len(xs)) and got[101] is None
    flipped = [(k, c, (1 - y) if f == 0 else y, f, s) for k, c, y, f, s in rows]
    got2 = {r["k"]: r["c_te"] for r in oof_target_encode(spark.createDataFrame(flipped, schema), "k", ["c"], "y", "fold").collect()}
    for k, _, _, f, _ in train:
        if f == 0:
            assert got2[k] == got[k]


def test_label_encode_gives_unseen_values_null_reports_them_or_fails(spark):
    from riskfold.operators.encoders import label_encode, unseen_values

    train = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k long, c string")
    other = spark.createDataFrame([(4, "b"), (5, None), (6, "zz"), (7, "zz"), (8, "B")], "k long, c string")
    _, coded, dictionary = label_encode(train, other, ["c"])
    assert {r["k"]: r["c"] for r in coded.collect()} == {4: 1, 5: 2, 6: None, 7: None, 8: None}  # 'a' < 'b' < 'nan'
    assert sorted(map(tuple, unseen_values(other, dictionary, ["c"]).collect())) == [("c", "B", 1), ("c", "zz", 2)]
    _, strict, _ = label_encode(train, other, ["c"], unseen_error=True)
    with pytest.raises(Exception, match="in column c"):
        strict.count()
