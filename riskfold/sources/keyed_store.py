"""Tables split into buckets by key, of which a merge rewrites only the buckets that change.

Layout under the store's root::

    data/<run>/<table>/_bucket=<b>/    the rows of one bucket, as one run wrote them
    commits/<run>/                     a one-row JSON commit: for every table the current folder of each bucket

A commit is written after all data of its run, and the newest commit (their names sort by time) is the store's state.
A run that stops half-way leaves no commit, so readers go on with the state before. Superseded folders stay until
the owner clears the store. One merge may run at a time: one that finds a newer commit than it started from fails.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from riskfold.sources.feature_store import new_run_id

#: Buckets of a new store. A bucket should hold what a few tasks can rewrite.
BUCKETS = 64
_BUCKET = "_bucket"


class StoreChanged(RuntimeError):
    """Another run has committed since this one read the store."""


@dataclass(frozen=True)
class StoredState:
    """What one commit says: the tables' schemas, the folder of each bucket that has rows, and the caller's notes."""

    run: str
    buckets: int
    schemas: dict[str, str]
    folders: dict[str, dict[str, str]]
    notes: dict


class KeyedStore:
    """Tables that share a key column. NULL keys have a bucket like any other value."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def latest(self) -> StoredState | None:
        try:
            row = self.spark.read.json(f"{self.root}/commits/*").orderBy(F.desc("run")).first()
        except AnalysisException:
            return None
        return StoredState(**json.loads(row["state"])) if row is not None else None

    def read(self, state: StoredState, table: str, buckets: set[int] | None = None) -> DataFrame:
        """A table's rows, or those in some buckets only."""
        schema = T.StructType.fromJson(json.loads(state.schemas[table]))
        folders = [f for b, f in state.folders[table].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def touched(self, state: StoredState, keys: DataFrame) -> set[int]:
        """The buckets in which ``keys`` lie."""
        return {r[_BUCKET] for r in keys.select(self._bucket(state.buckets)).distinct().collect()}

    def write(self, tables: Mapping[str, DataFrame], notes: dict | None = None) -> StoredState:
        """Store whole tables, in place of all that was there."""
        run = new_run_id()
        folders = {name: self._write(run, name, df, self.buckets) for name, df in tables.items()}
        return self._commit(StoredState(run, self.buckets, {n: df.schema.json() for n, df in tables.items()}, folders, notes or {}))

    def merge(self, state: StoredState, changed: DataFrame, fresh: Mapping[str, DataFrame], notes: dict | None = None) -> StoredState:
        """Replace the rows of the ``changed`` keys by the ``fresh`` ones, which must have such keys only.

        A changed key without fresh rows is dropped. Tables that ``fresh`` doesn't name stay as they are.
        """
        keys, run = changed.select(self.key).distinct(), new_run_id()
        touched = self.touched(state, keys)
        folders = dict(state.folders)
        for name, rows in fresh.items():
            old = self.read(state, name, touched)
            same = old[self.key].eqNullSafe(keys[self.key])
            written = self._write(run, name, old.join(keys, same, "left_anti").unionByName(rows), state.buckets) if touched else {}
            folders[name] = {b: f for b, f in state.folders[name].items() if int(b) not in touched} | written
        current = self.latest()
        if current is None or current.run != state.run:
            raise StoreChanged(f"{self.root} has a newer state than {state.run}; merge again")
        return self._commit(StoredState(run, state.buckets, state.schemas, folders, state.notes if notes is None else notes))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int").alias(_BUCKET)

    def _write(self, run: str, table: str, df: DataFrame, buckets: int) -> dict[str, str]:
        path = f"{self.root}/data/{run}/{table}"
        # Rebalancing splits large buckets over several tasks, and puts small ones together.
        rows = df.select("*", self._bucket(buckets)).hint("rebalance", F.col(_BUCKET))
        rows.write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).select(_BUCKET).distinct().collect()
        return {str(r[_BUCKET]): f"{path}/{_BUCKET}={r[_BUCKET]}" for r in written}

    def _commit(self, state: StoredState) -> StoredState:
        row = self.spark.createDataFrame([(state.run, json.dumps(asdict(state)))], "run string, state string")
        row.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{state.run}")
        return state
