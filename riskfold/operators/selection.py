"""Features that tell nothing new: constant ones, and near-copies of earlier ones by rank correlation.

A feature's ranks come from counts of its distinct values, so equal values share their average rank and no task
sorts a whole column. The ranks of a row are then brought together again, and each task adds up the products of all
pairs of features over its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.quantiles import exact_quantiles, feature_values
from riskfold.operators.ranking import exclusive_running_sum
from riskfold.session import ensure_checkpoint_dir

#: Parts into which the values of a feature are cut for ranking; each holds about as many rows.
_PARTS = 64


def _single_values(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """(row, feature, part, value): the values that are not missing, with the part of the feature's range that holds them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, row = feature_values(batch), batch.column("row").to_numpy()
            for feature, own in enumerate(edges):
                held = ~np.isnan(values[:, feature])
                value = values[held, feature] + np.float32(0)
                yield pa.RecordBatch.from_pydict({
                    "row": row[held], "feature": np.full(len(value), feature, np.int32), "part": np.searchsorted(own, value).astype(np.int32), "value": value,
                })

    return rows.select("row", "features").mapInArrow(cut, "row long, feature int, part int, value float")


def _pair_sums(ranked: DataFrame, middle: np.ndarray) -> np.ndarray:
    """Four matrices over all pairs (i, j): rows that hold both, and over them the sums of i's ranks, of their squares, and of products."""
    features = len(middle)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, features, features))
        for batch in batches:
            lists = batch.column("ranks")
            flat = lists.flatten()
            at = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), flat.field("feature").to_numpy()
            held, ranks = np.zeros((2, len(lists), features))
            held[at], ranks[at] = 1, flat.field("rank").to_numpy() - middle[at[1]]
            total += np.stack([held.T @ held, ranks.T @ held, (ranks**2).T @ held, ranks.T @ ranks])
        both, first, square, product = total.reshape(4, -1)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(features**2), "both": both, "first": first, "square": square, "product": product})

    names = ["both", "first", "square", "product"]
    sums = ranked.mapInArrow(added, "pair long, both double, first double, square double, product double").groupBy("pair").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    total = np.zeros((4, features**2))
    total[:, sums["pair"].to_numpy(np.int64)] = sums[names].to_numpy().T
    return total.reshape(4, features, features)


def _correlations(sums: np.ndarray) -> np.ndarray:
    """Entry (i, j): the correlation of both features' ranks where j is known; NaN if i is missing there, or if undefined."""
    both, first, square, product = sums
    rows = np.diag(both)
    with np.errstate(all="ignore"):
        spread = square - first**2 / rows
        # What rounding leaves of equal ranks is no spread.
        spread = np.where(spread > 1e-12 * square, spread, np.nan)
        found = (product - first * np.diag(first) / rows) / np.sqrt(spread * np.diag(spread))
    return np.where(both == rows, found, np.nan)


def select_features(rows: DataFrame, features: Sequence[str], least: float = 0.95) -> DataFrame:
    """(feature, decision, redundant_with, correlation), decided in the order of ``features``.

    ``rows`` holds a unique number ``row`` and the values in ``features``; it is read several times, so it should be stored. A
    feature is 'constant' if all rows agree, where missing counts as a value. It is 'redundant' if an earlier kept feature is
    known wherever this one is and their ranks correlate there by ``least`` or more, up or down. Others are 'kept'.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    count = len(features)
    single = _single_values(rows, exact_quantiles(rows, count, _PARTS))
    values = single.groupBy("feature", "part", "value").agg(F.count("*").alias("n")).checkpoint()
    known, distinct = np.zeros((2, count), np.int64)
    for r in values.groupBy("feature").agg(F.sum("n").alias("n"), F.count("*").alias("values")).collect():
        known[r["feature"]], distinct[r["feature"]] = r["n"], r["values"]
    below = exclusive_running_sum(values, ["feature"], "part", ["value"], "n", "below")
    ranks = below.select("feature", "value", (F.col("below") + (F.col("n") + 1) / 2).alias("rank"))
    ranked = single.join(ranks, ["feature", "value"]).groupBy("row").agg(F.collect_list(F.struct("feature", "rank")).alias("ranks"))
    correlation = _correlations(_pair_sums(ranked.select("ranks"), (known + 1) / 2))

    constant = (distinct == 0) | (distinct == 1) & (known == rows.count())
    kept: list[int] = []
    decisions = []
    for own, name in enumerate(features):
        close = [i for i in kept if abs(correlation[i, own]) >= least]
        if constant[own]:
            decisions.append((name, "constant", None, None))
        elif close:
            decisions.append((name, "redundant", features[close[0]], float(correlation[close[0], own])))
        else:
            kept.append(own)
            decisions.append((name, "kept", None, None))
    return rows.sparkSession.createDataFrame(decisions, "feature string, decision string, redundant_with string, correlation double")
