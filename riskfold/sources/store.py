"""Helpers for keyed result folders: content fingerprints and completion markers.

A result is reused only when its folder holds a completion marker, written
after every other part of the result. Folder names carry a fingerprint of the
inputs, so changed input data never meets a stale result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_MARKER = "_complete"


def row_hash(columns: Sequence[str]) -> Column:
    """Content hash of a row, as a decimal to be summed. It says which columns are NULL, as the plain hash skips those."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(38,0)")


def table_fingerprint(df: DataFrame) -> tuple[int, str]:
    """(rows, order-independent content hash) of a table, from one aggregation.

    Every row is hashed over all its columns; the hashes are summed exactly
    as decimals, so the result does not depend on partitioning or row order
    and repeated rows count each time.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_hash(df.columns)), F.lit(0)).cast("string").alias("s")).first()
    return int(row["n"]), str(row["s"])


def files_fingerprint(spark: SparkSession, path: str) -> tuple[int, str]:
    """(files, hash of every file's path, length and modification time) under ``path``.

    Only file metadata is listed (the binary-file source reads no content when
    the content column is not selected), so the check costs a listing, not a
    scan. Rewriting a file changes it even when the rows are the same, which
    errs on the side of recomputing.
    """
    meta = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    h = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = meta.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).cast("string").alias("s")).first()
    return int(row["n"]), str(row["s"])


def paths_fingerprint(spark: SparkSession, paths: dict[str, str], extra: dict | None = None) -> str:
    """Short hex digest over the named inputs' file metadata and any extra settings."""
    parts = {name: files_fingerprint(spark, p) for name, p in sorted(paths.items())}
    payload = json.dumps({"files": parts, "extra": extra or {}}, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]


def is_complete(spark: SparkSession, folder: str) -> bool:
    try:
        return spark.read.json(f"{folder.rstrip('/')}/{_MARKER}").count() > 0
    except AnalysisException:
        return False


def mark_complete(spark: SparkSession, folder: str, info: dict | None = None) -> None:
    payload = json.dumps(info or {}, sort_keys=True, default=str)
    spark.createDataFrame([(payload,)], "info string").coalesce(1).write.mode("overwrite").json(
        f"{folder.rstrip('/')}/{_MARKER}"
    )


def read_marker(spark: SparkSession, folder: str) -> dict:
    row = spark.read.json(f"{folder.rstrip('/')}/{_MARKER}").first()
    return json.loads(row["info"]) if row is not None else {}


def first_complete(spark: SparkSession, folder: str) -> dict | None:
    """The marker of the run in a subfolder of ``folder`` that is complete and started first, or None."""
    try:
        markers = [json.loads(r["info"]) for r in spark.read.json(f"{folder.rstrip('/')}/*/{_MARKER}").collect()]
    except AnalysisException:
        return None
    return min(markers, key=lambda m: (m["started"], m["folder"]), default=None)
