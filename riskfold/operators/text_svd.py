"""Text as a few numbers: TF-IDF weights projected on the leading singular directions of the training documents.

The documents' weights form a sparse matrix with up to 65,536 columns. Its directions are found by block Lanczos steps:
each pass over the stored rows multiplies a few vectors by the matrix and its transpose, and the driver holds only
those vectors. Terms, weights and directions are one small table, which is stored and scores later documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import shared_dir

#: Vectors that each pass multiplies, and the most passes.
_VECTORS = 4
_PASSES = 40
_BLOCK = 1 << 12


def _times_gram(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The vectors, multiplied by the matrix of (terms, weights) rows and then by its transpose."""
    size, held = len(vectors), rows.sparkSession.sparkContext.broadcast(vectors)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((-(-size // _BLOCK) * _BLOCK, vectors.shape[1]))
        for batch in batches:
            terms, weights = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "weights"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
            for i, vector in enumerate(held.value.T):
                along = np.bincount(row, weights * vector[terms], batch.num_rows)
                total[:, i] += np.bincount(terms, weights * along[row], len(total))
        blocks = [(i, b.tobytes()) for i, b in enumerate(total.reshape(-1, _BLOCK, vectors.shape[1])) if b.any()]
        yield pa.RecordBatch.from_pydict({"block": pa.array([i for i, _ in blocks], pa.int64()), "part": pa.array([b for _, b in blocks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("part").to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(total), pa.int64()), "part": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    result = np.zeros((-(-size // _BLOCK) * _BLOCK, vectors.shape[1]))
    for row in rows.mapInArrow(multiply, "block long, part binary").repartition("block").mapInArrow(add, "block long, part binary").collect():
        result[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = np.frombuffer(row["part"]).reshape(-1, vectors.shape[1])
    held.unpersist()
    return result[:size]


def leading_directions(rows: DataFrame, size: int, count: int = 2) -> np.ndarray:
    """``size`` x ``count``: the leading right singular vectors of sparse rows (terms array<int>, weights array<double>).

    Each vector's component of largest magnitude is positive. Directions that the rows don't have are 0.
    """
    basis, image = np.empty((size, 0)), np.empty((size, 0))
    block = np.random.default_rng(0).normal(size=(size, min(_VECTORS, size)))
    found = np.zeros((size, count))
    for _ in range(_PASSES if size else 0):
        # Twice, as one projection leaves rounding errors behind.
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        basis, image = np.hstack([basis, block]), np.hstack([image, _times_gram(rows, block)])
        values, inner = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        inner, values = inner[:, ::-1][:, :count], np.maximum(values[::-1][:count], 0)
        held = values > 1e-12 * max(values[0], 1e-300)
        found[:, : len(held)] = basis @ inner * held
        rest = image @ inner - basis @ inner * values
        if np.linalg.norm(rest) <= 1e-10 * values[0] or basis.shape[1] + block.shape[1] > size:
            break
        block = image[:, -block.shape[1] :]
    largest = np.abs(found).argmax(axis=0) if size else []
    return found * np.where(found[largest, np.arange(count)] < 0, -1.0, 1.0) if size else found


def weigh(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, term, tf) with the columns of ``terms``, a table small enough for every task, and ``raw``: the weight before scaling."""
    return counts.join(F.broadcast(terms), "term").withColumn("raw", F.col("tf") * F.col("idf"))


def _length() -> Column:
    """By which a document's weights are divided, so that their squares add up to 1."""
    return F.sqrt(F.sum(F.col("raw") * F.col("raw")))


def fit_text_svd(counts: DataFrame, n_docs: int, id_col: str, max_terms: int = 65536, min_df: int = 2) -> str:
    """Fit on (id, term, tf) of ``n_docs`` training documents; returns the path of the stored model.

    The model is a table (term, term_index, idf, svd_1, svd_2) of the terms in at least ``min_df`` documents,
    at most ``max_terms``, the most frequent first.
    """
    spark, folder = counts.sparkSession, shared_dir(counts.sparkSession, "text-svd", uuid.uuid4().hex)
    stats = counts.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("n")).where(F.col("df") >= min_df)
    order = [F.desc("n"), F.asc("term")]
    kept = stats.orderBy(*order).limit(max_terms).withColumn("term_index", F.row_number().over(Window.orderBy(*order)) - 1)
    kept.select("term", "term_index", (1 + F.log((1.0 + n_docs) / (1 + F.col("df")))).alias("idf")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    cells = F.sort_array(F.collect_list(F.struct("term_index", "raw")))
    rows = weigh(counts, terms).groupBy(id_col).agg(cells.alias("cells"), _length().alias("length"))
    weights = F.transform("cells.raw", lambda raw: raw / F.col("length"))
    rows.select(F.col("cells.term_index").alias("terms"), weights.alias("weights")).write.parquet(f"{folder}/rows")
    directions = leading_directions(spark.read.parquet(f"{folder}/rows"), terms.count())
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(directions.tolist())], "term_index int, svd_1 double, svd_2 double")
    terms.join(table, "term_index").write.parquet(f"{folder}/model")
    return f"{folder}/model"


def apply_text_svd(docs: DataFrame, counts: DataFrame, model: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with svd_1 and svd_2, from their (id, term, tf); 0 and 0 for documents without a known term."""
    sums = [(F.sum(F.col("raw") * F.col(c)) / _length()).alias(c) for c in ("svd_1", "svd_2")]
    return docs.join(weigh(counts, model).groupBy(id_col).agg(*sums), id_col, "left").fillna(0.0, ["svd_1", "svd_2"])
