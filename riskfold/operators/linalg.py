"""Projection of vectors onto their leading singular directions, uncentred.

The right singular vectors of X are the eigenvectors of the d x d Gramian
XᵀX, which ``RowMatrix`` sums over partitions (a tree aggregation of
per-partition outer products), so only a d x k matrix reaches the driver.
Each direction's sign is fixed so that its largest-magnitude component is
positive; the projection is a per-row dot product evaluated by Spark
expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Vectors as MLlibVectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_vectors(df: DataFrame, vec_col: str) -> tuple[DataFrame, int]:
    """Rows whose vector is non-null, free of NULL and NaN, and of the most common length."""
    ok = df.where(
        F.col(vec_col).isNotNull()
        & ~F.exists(F.col(vec_col), lambda x: x.isNull() | F.isnan(x))
    ).withColumn("_len", F.size(vec_col))
    top = ok.groupBy("_len").count().orderBy(F.desc("count"), F.asc("_len")).first()
    if top is None:
        return ok.drop("_len"), 0
    dim = int(top["_len"])
    return ok.where(F.col("_len") == dim).drop("_len"), dim


def right_singular_vectors(df: DataFrame, vec_col: str, k: int) -> np.ndarray:
    """d x k matrix of unit right singular vectors, sign-fixed, largest singular value first."""
    rows = df.select(F.col(vec_col).cast("array<double>").alias("v")).rdd.map(lambda r: MLlibVectors.dense(r.v))
    svd = RowMatrix(rows).computeSVD(k, computeU=False)
    v = np.array(svd.V.toArray())
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


def dot_with(vec_col: str, direction: np.ndarray) -> Column:
    coeffs = F.array(*[F.lit(float(x)) for x in direction])
    products = F.zip_with(F.col(vec_col).cast("array<double>"), coeffs, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def svd_project(df: DataFrame, id_col: str, vec_col: str, k: int = 2) -> DataFrame:
    """(id, svd_1..svd_k): dot products with the k leading right singular vectors of the clean rows."""
    clean, dim = clean_vectors(df, vec_col)
    if dim == 0:
        return clean.select(id_col, *[F.lit(None).cast("double").alias(f"svd_{j + 1}") for j in range(k)])
    v = right_singular_vectors(clean, vec_col, k)
    return clean.select(id_col, *[dot_with(vec_col, v[:, j]).alias(f"svd_{j + 1}") for j in range(v.shape[1])])
