"""Loading raw tables into stored Parquet tables with declared schemas.

Each file is checked against its declared schema (column names, order and
types) before anything is written; a file that differs is rejected with an
error that names it, and no table is written for it. Float NaN is stored as
NULL. Rows are kept as delivered: no filtering, deduplication or sorting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskfold.sources.tables import nan_to_null


class SchemaMismatch(ValueError):
    pass


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        retyped = [n for n, t in got if n in dict(want) and dict(want)[n] != t]
        raise SchemaMismatch(
            f"{source}: schema differs from the declared one (missing {missing}, unexpected {extra}, "
            f"other type {retyped})"
        )


def read_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a file with its declared schema after checking the file's own schema.

    CSV files carry no types, so only their header is checked, and values are
    parsed with the declared types.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, declared, path)
        return nan_to_null(spark.read.schema(declared).parquet(path))
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        if header != declared.fieldNames():
            raise SchemaMismatch(f"{path}: header {header} differs from the declared columns")
        return nan_to_null(spark.read.option("header", True).option("mode", "FAILFAST").schema(declared).csv(path))
    raise ValueError(f"unsupported format {fmt}")


def ingest_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    target_root: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Check every source, then write each as ``<target_root>/<name>``; returns (table_name, n_rows).

    All schemas are checked before the first write, so a bad file stops the
    load with nothing half-written. Rerunning replaces the stored tables.
    """
    frames = {name: read_declared(spark, path, schemas[name], fmt) for name, path in sources.items()}
    rows = []
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{target_root.rstrip('/')}/{name}")
        rows.append((name.lower(), spark.read.parquet(f"{target_root.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
