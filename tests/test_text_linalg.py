"""TF-IDF and SVD projection against direct computations on small made-up input."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from riskfold.operators.linalg import svd_project
from riskfold.operators.text import TOKEN_PATTERN, idf_weight, tfidf_long


def test_tfidf_matches_direct_formula(spark):
    # made-up sentences for the test
    docs = [(1, "Loans and loans again, repaid late"), (2, "The loan was repaid early"),
            (3, "late late payments on the card"), (4, "card repaid"), (5, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r["doc_id"], r["term"]): r["tfidf"] for r in tfidf_long(df, "doc_id", "text", min_df=2, stop_words=["the", "and", "on", "was"]).collect()}
    tokens = {d: [w for w in re.findall(r"\b\w\w+\b", (t or "").lower()) if w not in {"the", "and", "on", "was"}] for d, t in docs}
    dfreq = Counter(w for ws in tokens.values() for w in set(ws))
    vocab = {w for w, c in dfreq.items() if c >= 2}
    expected = {}
    for d, ws in tokens.items():
        tf = Counter(w for w in ws if w in vocab)
        weights = {w: c * idf_weight(len(docs), dfreq[w]) for w, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in weights.values()))
        expected.update({(d, w): v / norm for w, v in weights.items()})
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)
    assert TOKEN_PATTERN


def test_svd_projection_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 6)) + np.array([3, 0, 0, 1, 0, 0])
    rows = [(i, [float(v) for v in x[i]]) for i in range(40)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (102, [1.0, 2.0]), (103, [float("nan")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["svd_1"], r["svd_2"]) for r in svd_project(df, "vec_id", "embedding").collect()}
    assert set(got) == set(range(40))
    x32 = x.astype(np.float32).astype(np.float64)
    _, _, vt = np.linalg.svd(x32, full_matrices=False)
    v = vt[:2].T
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    proj = x32 @ v
    for i in range(40):
        assert got[i][0] == pytest.approx(proj[i, 0], abs=1e-6)
        assert got[i][1] == pytest.approx(proj[i, 1], abs=1e-6)


def test_only_texts_are_brought_together_by_document(spark):
    df = spark.createDataFrame([(1, "red blue red"), (2, "blue"), (1, "red")], "doc_id long, text string")
    weights = tfidf_long(df, "doc_id", "text", min_df=1)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and not re.search(r"hashpartitioning\(doc_id#\d+L?, term", plan)
    assert {(r["doc_id"], r["term"]) for r in weights.collect()} == {(1, "red"), (1, "blue"), (2, "blue")}
