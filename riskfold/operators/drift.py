"""How far the distribution of each feature moved from one set of rows to another."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.quantiles import exact_quantiles, feature_values

LEAST_SHARE = 0.0001


def _bin_counts(rows: DataFrame, edges: list[np.ndarray], bins: int) -> np.ndarray:
    """Rows by split (0 before, 1 after), feature and bin; bin 0 is for missing values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(edges), bins), np.int64)
        for batch in batches:
            values, after = feature_values(batch), batch.column("after").to_numpy(zero_copy_only=False).astype(np.int64)
            for i, own in enumerate(edges):
                at = np.where(np.isnan(values[:, i]), 0, np.searchsorted(own, values[:, i]) + 1)
                total[:, i] += np.bincount(after * bins + at, minlength=2 * bins).reshape(2, bins)
        yield pa.RecordBatch.from_pydict({"i": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(2 * len(edges) * bins, np.int64)
    for row in rows.mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        total[row["i"]] = row["n"]
    return total.reshape(2, len(edges), bins)


def population_stability(rows: DataFrame, features: Sequence[str], parts: int = 10) -> DataFrame:
    """(feature, psi) between the rows with ``after`` false and true, from their ``features`` arrays.

    Bins are ``parts`` equal parts of the values before, with exact edges, and one bin for missing values. Shares below
    LEAST_SHARE count as that. The index is 0 for equal distributions, and NULL if either side has no rows.
    """
    edges = exact_quantiles(rows.where("not after"), len(features), parts)
    counts = _bin_counts(rows.select("after", "features"), edges, parts + 1)
    sizes = counts.sum(axis=2, keepdims=True)
    p, q = np.maximum(counts / np.maximum(sizes, 1), LEAST_SHARE)
    psi = ((q - p) * np.log(q / p)).sum(axis=1)
    found = [(f, float(x) if known else None) for f, x, known in zip(features, psi, sizes.min(axis=0)[:, 0] > 0, strict=True)]
    return rows.sparkSession.createDataFrame(found, "feature string, psi double")
