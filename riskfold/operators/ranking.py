"""Distributed positions and running sums inside large ordered groups.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task.
For groups that can hold a large share of the rows (a binary label, one score
column), ``exclusive_running_sum`` instead splits each group by a coarse
bucket whose order agrees with the sort order:

1. inside each (group, bucket) a window gives the running sum before the row;
2. a small table of bucket totals (groups x buckets rows) gives each bucket's
   starting offset;
3. the offset is joined back and added.

Any bucket function that is monotone in the order works: a prefix of a hash
for seeded shuffles, or ``even_bucket`` for numbers and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Into how many buckets ``even_bucket`` cuts a large group.
EVEN_BUCKETS = 64


def exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[Column | str],
    weight: Column | str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over earlier rows of the row's group.

    Order is (bucket_col, *order_cols); the bucket must be consistent with the
    order (every row of a lower bucket sorts before every row of a higher
    one). With weight 1 and unique order values, ``out_col`` is the zero-based
    position in the group.
    """
    weight_col = F.col(weight) if isinstance(weight, str) else weight
    df = df.withColumn("_w", weight_col)
    local = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_local = df.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    totals = df.groupBy(*group_cols, bucket_col).agg(F.sum("_w").alias("_bucket_total"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, bucket_col, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        with_local.join(offsets, on=[*group_cols, bucket_col], how="inner")
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
        .drop("_w", "_local", "_offset")
    )


def even_bucket(df: DataFrame, group_cols: Sequence[str], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: an order-consistent bucket of ``value``, with about as many rows in each bucket of a group.

    ``df`` has one row per group and distinct value. The borders are values drawn by their hash, about ``EVEN_BUCKETS`` a
    group, so outliers and common beginnings don't crowd a bucket, and a repeated task finds the same borders.
    NULL sorts first.
    """
    groups = list(group_cols)
    sizes = df.groupBy(*groups).agg(F.count("*").alias("_size"))
    drawn = df.join(sizes, groups).where(F.col(value).isNotNull() & (F.pmod(F.xxhash64(value), F.col("_size")) < EVEN_BUCKETS))
    borders = drawn.groupBy(*groups).agg(F.sort_array(F.collect_set(value)).alias("_borders"))
    below = F.filter("_borders", lambda border: border <= F.col(value))
    return df.join(borders, groups, "left").withColumn(out_col, F.coalesce(F.size(below), F.lit(0))).drop("_borders")
