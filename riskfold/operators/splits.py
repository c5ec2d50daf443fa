"""Seeded, partition-independent splits of keyed rows.

Both splits hash the key with a seed (the first hex digits of
``md5('<seed>:<key>')``), so an entity's assignment depends only on its key and
the seed, never on partitioning, row order or other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import exclusive_running_sum

_HASH_DIGITS = 8
_BUCKET_DIGITS = 3  # 4096 order-consistent buckets for distributed ranking


def seeded_hex(key: Column | str, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_unit(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the seeded hash of the key."""
    h = F.conv(F.substring(seeded_hex(key, seed), 1, _HASH_DIGITS), 16, 10).cast("double")
    return h / F.lit(float(16**_HASH_DIGITS))


def holdout_split(
    df: DataFrame, key: str, holdout_share: float = 0.2, seed: int = 42, out_col: str = "split"
) -> DataFrame:
    """Label each row 'holdout' with probability ``holdout_share``, else 'fit'."""
    return df.withColumn(
        out_col, F.when(seeded_unit(key, seed) < F.lit(holdout_share), F.lit("holdout")).otherwise(F.lit("fit"))
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 7, seed: int = 1337, out_col: str = "fold"
) -> DataFrame:
    """Shuffled folds that keep each label's rows spread evenly.

    Rows of each label are ranked by the seeded hash (key breaks ties) and
    dealt round-robin into folds, so within a label fold sizes differ by at
    most one. The rank is computed with hash-prefix buckets, so a label that
    holds most rows is still ranked by many tasks.
    """
    hexed = df.withColumn("_h", seeded_hex(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, _BUCKET_DIGITS), 16, 10).cast("int")
    )
    ranked = exclusive_running_sum(hexed, [label], "_b", ["_h", key], F.lit(1), "_rank")
    return ranked.withColumn(out_col, (F.col("_rank") % F.lit(n_folds)).cast("int")).drop("_h", "_b", "_rank")
