"""Exact quantiles of many columns at once, by counting.

Single-precision numbers have an order-preserving code of 32 bits. One pass counts the first eight bits of every
column's codes, which narrows each quantile down to one value of those bits; the next pass counts the next eight
bits of the codes that begin so, and so on. After four passes all quantiles are known exactly, whatever the values'
distribution, and no pass sorts or shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_rows(df: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """keep... and ``features``: all feature columns as one array of single-precision numbers, where NULL is NaN."""
    return df.select(*keep, F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(float("nan"))) for c in features]).alias("features"))


def feature_values(batch: pa.RecordBatch) -> np.ndarray:
    """The ``features`` arrays of a batch as a matrix."""
    column = batch.column("features")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(len(column), -1)


def _codes(values: np.ndarray) -> np.ndarray:
    bits = (values + np.float32(0)).view(np.uint32)
    return np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)


def _values(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(np.uint32)
    return np.where(codes >> np.uint32(31), codes ^ np.uint32(1 << 31), ~codes).astype(np.uint32).view(np.float32)


def _count(rows: DataFrame, keys: np.ndarray, shift: int) -> np.ndarray:
    """For each of ``keys`` (column and first bits of a code), how often each value of the next eight bits follows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys) * 256, np.int64)
        for batch in batches:
            values = feature_values(batch)
            column = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape)
            held = ~np.isnan(values)
            codes, begins = _codes(values[held]), column[held] << np.uint64(32)
            begins |= codes >> np.uint64(shift + 8)
            at = np.minimum(np.searchsorted(keys, begins), len(keys) - 1)
            cells = at * 256 + (codes >> np.uint64(shift) & np.uint64(255)).astype(np.int64)
            total += np.bincount(cells[keys[at] == begins], minlength=len(total))
        yield pa.RecordBatch.from_pydict({"i": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(len(keys) * 256, np.int64)
    found = rows.select("features").mapInArrow(counted, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    total[found["i"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total.reshape(-1, 256)


def exact_quantiles(rows: DataFrame, columns: int, parts: int) -> list[np.ndarray]:
    """For each of the ``columns`` columns of ``features``, the distinct edges between ``parts`` equal parts, ascending.

    Edge k is the smallest value v such that at least k/parts of the column's values are at most v. Missing values
    don't count, and a column without values has no edges. The driver holds 256 counts for each edge.
    """
    column, k = np.divmod(np.arange(columns * (parts - 1)), parts - 1)
    begins, ranks = column.astype(np.uint64) << np.uint64(32), None
    for shift in (24, 16, 8, 0):
        keys, at = np.unique(begins, return_inverse=True)
        upto = np.cumsum(_count(rows, keys, shift), axis=1)
        if ranks is None:
            sizes = upto[at, -1]
            used = sizes > 0
            column, at, ranks = column[used], at[used], -(-(k[used] + 1) * sizes[used] // parts)
            if not len(at):
                break
        byte = (upto[at] >= ranks[:, None]).argmax(axis=1)
        ranks = ranks - np.where(byte > 0, upto[at, byte - 1], 0)
        codes = (keys[at] & np.uint64(0xFFFFFFFF)) << np.uint64(8) | byte.astype(np.uint64)
        begins = column.astype(np.uint64) << np.uint64(32) | codes
    return [np.unique(_values(begins[column == c] & np.uint64(0xFFFFFFFF))) if len(ranks) else np.empty(0, np.float32) for c in range(columns)]
