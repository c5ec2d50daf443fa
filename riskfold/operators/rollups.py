"""Keyed rollups: history tables to one row per entity.

Every rollup aggregates the child table by key first and only then left-joins
the result to the spine. Aggregating first lets Spark combine rows map-side
(partial aggregation), so a key that holds a large share of the rows is reduced
inside each input task before the shuffle, and the join sees one row per key.
The aggregate output is already hash-partitioned on the key, so the following
join reuses that partitioning on the aggregate side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STAT_FUNCS = {
    "sum": F.sum,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "std": F.stddev_samp,
    "count": F.count,
}


def entity_spine(train: DataFrame, test: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> DataFrame:
    """Every train and test key with its split ('train'/'test') and label (NULL for test)."""
    return train.select(
        F.col(key), F.lit("train").alias("split"), F.col(label).cast("int").alias(label)
    ).unionByName(
        test.select(F.col(key), F.lit("test").alias("split"), F.lit(None).cast("int").alias(label))
    )


def attach_aggregate(
    spine: DataFrame, agg: DataFrame, key: str, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Left-join a per-key aggregate to the spine; unmatched keys get NULL, or the given defaults."""
    joined = spine.join(agg, on=key, how="left")
    if not defaults:
        return joined
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def multi_stat_rollup(
    df: DataFrame,
    key: str,
    stats: Mapping[str, Sequence[str]],
    row_count_name: str | None = None,
    sum_default: float | None = 0.0,
    as_double: bool = True,
) -> DataFrame:
    """Per key, named statistics of columns as ``<col>_<stat>``.

    ``stats`` maps a column to any of sum, mean, max, min, std (sample) and
    count (non-null values). NULLs are skipped. A sum over only NULLs is
    ``sum_default`` (0, as a keyed sum of nothing), so that after the join an
    entity with rows gets 0 while an entity without rows stays NULL.
    ``row_count_name`` adds the number of rows per key.
    """
    aggs: list[Column] = []
    for col, names in stats.items():
        for stat in names:
            expr = _STAT_FUNCS[stat](F.col(col))
            if stat == "sum" and sum_default is not None:
                expr = F.coalesce(expr, F.lit(sum_default))
            if as_double and stat != "count":
                expr = expr.cast("double")
            aggs.append(expr.alias(f"{col}_{stat}"))
    if row_count_name:
        aggs.append(F.count(F.lit(1)).alias(row_count_name))
    return df.groupBy(key).agg(*aggs)


def latest_row_per_key(
    df: DataFrame,
    key: str,
    newest: str,
    ascending_ties: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The latest row of each key: greatest ``newest`` value, rows with NULL there dropped.

    Rows sharing the latest value are ordered by ``ascending_ties`` (ascending,
    NULL last), then by the remaining output columns, so the choice is
    deterministic. This is a ``min`` over an ordering struct rather than a
    window, so it aggregates map-side and a key with many rows does not land
    whole in one task.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in (key, newest, *ascending_ties)]
    order: list[Column] = [(-F.col(newest)).alias("_o0")]
    for i, c in enumerate([*ascending_ties, *rest]):
        order.append(F.col(c).isNull().alias(f"_n{i}"))
        order.append(F.col(c).alias(f"_v{i}"))
    # All other columns are read back from the places by which rows are ordered.
    place = {newest: "_newest"} | {c: f"_v{i}" for i, c in enumerate([*ascending_ties, *rest])}
    best = (
        df.where(F.col(newest).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*order, F.col(newest).alias("_newest"))).alias("_best"))
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{place[c]}").alias(c) for c in columns])


def category_count_pivot(
    df: DataFrame,
    key: str,
    col: str,
    values: Sequence[str],
    prefix: str,
    other_name: str | None = None,
) -> DataFrame:
    """One count column per listed category (``prefix + value``), per key.

    With ``other_name``, one more column counts rows with any other value,
    NULL included, so the counts add up to the key's rows. This is a one-hot
    encoding summed per key, written as conditional counts in one aggregation
    with explicit values, so an absent category still gets its column.
    """
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    if other_name:
        aggs.append(
            F.count_if(F.col(col).isNull() | ~F.col(col).isin(*values)).alias(other_name)
        )
    return df.groupBy(key).agg(*aggs)


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Frequency of each value of ``col``; the NULL group, if present, counts 0."""
    return df.groupBy(col).agg(F.count(F.col(col)).alias(count_name))


def two_level_rollup(
    df: DataFrame, key: str, sub_key: str, col: str, inner: str, outer: str, out_name: str
) -> DataFrame:
    """``inner`` of ``col`` per (key, sub_key), then ``outer`` of those per key."""
    inner_df = df.groupBy(key, sub_key).agg(_STAT_FUNCS[inner](F.col(col)).alias("_inner"))
    return inner_df.groupBy(key).agg(_STAT_FUNCS[outer](F.col("_inner")).cast("double").alias(out_name))


def frequency_mean_encode(df: DataFrame, key: str, col: str, out_name: str) -> DataFrame:
    """Per key, the mean over its rows of how often the row's value occurs in the whole table.

    NULL values are skipped. Rows are first reduced to (key, value, rows), the
    table-wide frequency of each value is computed once, and the two are
    joined on the value; a hot value is split by adaptive skew-join handling.
    """
    pairs = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_rows"))
    freq = pairs.groupBy(col).agg(F.sum("_rows").alias("_freq"))
    return (
        pairs.join(freq, on=col, how="inner")
        .groupBy(key)
        .agg(
            (F.sum(F.col("_rows") * F.col("_freq")) / F.sum("_rows")).cast("double").alias(out_name)
        )
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
