"""A store of keyed feature blocks: write once, reuse while inputs and definitions match.

Layout under the store root, per block::

    <block>/data/<run>/        the block's rows (Parquet), one folder per write
    <block>/commits/<run>/     a one-row JSON commit: data folder, version, input fingerprint

A commit is written only after its data folder is complete, and the newest
commit (commit names sort by time) names the block's current data. A write
that stops half-way leaves no commit, so the next run recomputes that block
and every completed block is reused. Nothing is deleted: superseded data
folders stay until the owner clears the store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class BlockCommit:
    block: str
    data: str
    version: str
    fingerprint: str
    n_rows: int


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_commit(spark: SparkSession, root: str, block: str) -> BlockCommit | None:
    try:
        commits = spark.read.json(f"{root}/{block}/commits/*")
    except AnalysisException:
        return None
    row = commits.orderBy(commits["run"].desc()).first()
    if row is None:
        return None
    info = json.loads(row["info"])
    return BlockCommit(block, info["data"], info["version"], info["fingerprint"], int(info["n_rows"]))


def write_block(
    spark: SparkSession, root: str, block: str, df: DataFrame, version: str, fingerprint: str
) -> BlockCommit:
    """Write the block's rows to a new data folder, then commit it."""
    run = new_run_id()
    data = f"{root}/{block}/data/{run}"
    df.write.mode("errorifexists").parquet(data)
    n_rows = spark.read.parquet(data).count()
    info = {"data": data, "version": version, "fingerprint": fingerprint, "n_rows": n_rows}
    spark.createDataFrame([(run, json.dumps(info))], "run string, info string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{root}/{block}/commits/{run}")
    return BlockCommit(block, data, version, fingerprint, n_rows)


def read_block(spark: SparkSession, commit: BlockCommit) -> DataFrame:
    return spark.read.parquet(commit.data)


@dataclass(frozen=True)
class BlockDef:
    name: str
    compute: Callable[[], DataFrame]
    version: str
    fingerprint: Callable[[], str]


def materialize(
    spark: SparkSession, root: str, blocks: Sequence[BlockDef], force: Sequence[str] = ()
) -> dict[str, tuple[BlockCommit, bool]]:
    """Make every block current, in order; returns name -> (commit, recomputed).

    A block is reused when its newest commit has the same version and input
    fingerprint and it is not named in ``force``; otherwise it is computed
    and committed.
    """
    out: dict[str, tuple[BlockCommit, bool]] = {}
    for b in blocks:
        fp = b.fingerprint()
        current = latest_commit(spark, root, b.name)
        if current is not None and b.name not in force and current.version == b.version and current.fingerprint == fp:
            out[b.name] = (current, False)
            continue
        out[b.name] = (write_block(spark, root, b.name, b.compute(), b.version, fp), True)
    return out
