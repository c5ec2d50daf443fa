"""Feature selection against pandas ranks, the stored matrix, and the search for model settings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskfold.operators.selection import select_features


def plain_selection(table, least):
    """The rules, feature by feature, on a table that fits in memory."""
    ranks, decided, kept = table.rank(), {}, []
    for own in table:
        known = table[own].notna()
        if table[own].nunique(dropna=False) <= 1:
            decided[own] = ("constant", None, None)
            continue
        for earlier in kept:
            a, b = ranks[earlier][known], ranks[own][known]
            if table[earlier][known].notna().all() and a.nunique() > 1 and b.nunique() > 1 and abs(np.corrcoef(a, b)[0, 1]) >= least:
                decided[own] = ("redundant", earlier, np.corrcoef(a, b)[0, 1])
                break
        else:
            kept.append(own)
            decided[own] = ("kept", None, None)
    return decided


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 300))
    gaps = rng.random(300) < 0.3
    return pd.DataFrame({
        "same": np.ones(300), "a": a, "nothing": np.full(300, np.nan), "copy": np.exp(3 * a), "down": -a + 0.01 * b,
        "some": np.where(gaps, np.nan, a), "b": b, "same_or_missing": np.where(gaps, np.nan, 5), "whole": np.where(gaps, b, 10 * b),
        "ties": np.round(b), "outlier": np.where(np.arange(300) == 5, 1e30, 0), "outlier_down": np.where(np.arange(300) == 5, -1e9, 0),
        "known_where_gaps": np.where(gaps, b, np.nan),
    }).astype(np.float32)


def as_rows(spark, table, sign=1):
    return spark.createDataFrame([(i, (sign * v).tolist()) for i, v in enumerate(table.to_numpy())], "row long, features array<float>").repartition(3)


@pytest.mark.parametrize("least", [0.95, 0.6])
def test_selection_equals_the_rules(spark, table, least):
    found = {r[0]: tuple(r)[1:] for r in select_features(as_rows(spark, table), list(table), least).collect()}
    for name, (decision, other, correlation) in plain_selection(table, least).items():
        assert found[name] == (decision, other, None if correlation is None else pytest.approx(correlation, abs=1e-9)), name


def test_negated_features_get_the_same_decisions(spark, table):
    both = [{r[0]: r[1:3] for r in select_features(as_rows(spark, table, sign), list(table)).collect()} for sign in (1, -1)]
    assert both[0] == both[1]
    assert {r["decision"] for r in select_features(as_rows(spark, table[:0]), list(table)).collect()} == {"constant"}
