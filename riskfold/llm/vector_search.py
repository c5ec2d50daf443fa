"""Nearest vectors by cosine, through hashing.

On unit vectors a larger cosine is a smaller distance, so random projections cut into equal steps
(p-stable hashing) send near vectors to the same or a neighbouring bucket. For each table a query visits its
own bucket and then those its projections nearly fell into, in order of estimated success. What the
tables bring together is ranked by the exact cosine. Queries whose buckets hold too few rows, as in small
tables, are compared with all rows.

Queries go to the rows in blocks: each task keeps the nearest rows of every query and passes on only
those, so a vector with very many copies costs one task no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import ensure_checkpoint_dir

TABLES = 24
PROJECTIONS = 5
STEP = 1.0
#: Buckets that a query visits in each table.
VISITS = 48
QUERY_BLOCK = 8192
_ROWS = 2048
_PAIRS = 1 << 17


def unit_vectors(ids: pa.Array, column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension, the ids and unit vectors of all usable rows: no NULL, zero or non-finite ones."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False), np.int64)
    values = pc.fill_null(pc.list_flatten(column).cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero((sizes == size) & known)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        largest = np.abs(vectors).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        vectors = vectors[usable] / largest[usable, None]
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        found[size] = (pc.take(ids, pa.array(rows[usable])).to_numpy(zero_copy_only=False).astype(np.int64), vectors)
    return found


def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((TABLES, size, PROJECTIONS)), random.random((TABLES, 1, PROJECTIONS))


def _codes(steps: np.ndarray) -> np.ndarray:
    """One number for each bucket, given its step in each projection."""
    return (steps.astype(np.int64) * np.array([10_007**i for i in range(PROJECTIONS)], np.int64)).sum(axis=-1)


class QueryBlock:
    """Queries of one dimension with the buckets they visit, sorted by bucket for each table, or ``everywhere``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, everywhere: bool = False):
        self.ids, self.vectors, self.everywhere = ids, vectors, everywhere
        #: How many rows to compare at once.
        self.rows = max(1, 8 * _PAIRS // len(ids)) if everywhere else _ROWS
        if everywhere:
            return
        self.directions, self.shifts = _projections(vectors.shape[1])
        moves = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
        self.tables = []
        for directions, shift in zip(self.directions, self.shifts, strict=True):
            place = vectors @ directions / STEP + shift
            own = np.floor(place)
            above = place - own
            # How far the query is from the edge it would have to cross, squared and summed.
            cost = ((moves[None] == -1) * above[:, None] ** 2 + (moves[None] == 1) * (1 - above[:, None]) ** 2).sum(axis=2)
            best = np.argsort(cost, axis=1, kind="stable")[:, :VISITS]
            codes = _codes(own[:, None] + moves[best]).ravel()
            order = np.argsort(codes, kind="stable")
            self.tables.append((codes[order], order // best.shape[1]))

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row id, cosine) of the ``count`` nearest of these rows that each query's buckets hold."""
        met = np.full((len(self.ids), len(ids)), self.everywhere)
        for (codes, queries), directions, shift in () if self.everywhere else zip(self.tables, self.directions, self.shifts, strict=True):
            own = _codes(np.floor(vectors @ directions / STEP + shift))
            low, high = np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")
            times = high - low
            hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            met[queries[hit], np.repeat(np.arange(len(ids)), times)] = True
        met &= self.ids[:, None] != ids[None]
        query, row = np.nonzero(met)
        cosine = np.empty(len(query))
        for at in range(0, len(query), _PAIRS):
            part = slice(at, at + _PAIRS)
            cosine[part] = np.einsum("ij,ij->i", self.vectors[query[part]], vectors[row[part]])
        return best_of(query, ids[row], cosine, count)


def best_of(query: np.ndarray, ids: np.ndarray, cosine: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest cosines of each query, ties to the smaller id."""
    order = np.lexsort((ids, -cosine, query))
    query, ids, cosine = query[order], ids[order], cosine[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < count], ids[rank < count], cosine[rank < count]


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """The ``count`` nearest other rows of every row of (vec_id, embedding) for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id. Rows with a NULL id, and vectors that are NULL, empty, zero or hold NULL or non-finite
    components, take no part; vectors are only compared with others of their dimension. Queries are
    rows of distinct ids. A query has fewer than ``count`` neighbours only if there are no more. The rows are
    scanned once for every ``block`` queries, and again for those that the hashing left with too few.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.select("vec_id", "embedding")
    queries = vectors.where(is_query).where("vec_id is not null and embedding is not null")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(held):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for size, (ids, own) in unit_vectors(batch.column("vec_id"), batch.column("embedding")).items():
                    if size not in held.value:
                        continue
                    queries = held.value[size]
                    for at in range(0, len(ids), queries.rows):
                        new = queries.nearest(ids[at : at + queries.rows], own[at : at + queries.rows], count)
                        best[size] = best_of(*map(np.concatenate, zip(best[size], new, strict=True)), count) if size in best else new
            for size, (query, ids, cosine) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(held.value[size].ids[query]), pa.array(ids), pa.array(cosine)], names=["query_id", "vec_id", "score"])

        return rows

    def neighbours(queries: DataFrame, everywhere: bool) -> DataFrame:
        blocks = 1 + queries.count() // block
        found = spark.createDataFrame([], "query_id long, vec_id long, score double, rank int")
        for number in range(blocks):
            rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
            usable = unit_vectors(rows.column("vec_id").chunk(0), rows.column("embedding").chunk(0)) if rows.num_rows else {}
            usable = {size: QueryBlock(*own, everywhere) for size, own in usable.items() if len(own[0])}
            if usable:
                near = vectors.mapInArrow(search(spark.sparkContext.broadcast(usable)), "query_id long, vec_id long, score double")
                found = found.unionByName(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).checkpoint())
        return found

    hashed = neighbours(queries, everywhere=False)
    full = hashed.where(F.col("rank") == count).select("query_id")
    short = queries.join(full, queries["vec_id"] == full["query_id"], "left_anti")
    found = hashed.join(full, "query_id", "left_semi").unionByName(neighbours(short, everywhere=True))
    return found.select("query_id", "rank", "vec_id", "score")
