"""Feature scaling on the wide feature table (one row per entity, one column per feature).

Statistics are fitted on the training rows only, with one group per feature, which is
reduced within each task before anything moves. They are applied in a projection, so
scaling joins nothing. NULL values stay NULL and are left out of the statistics; a feature
without training values becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features fitted at once. Spark sorts the rows when a task has more than 128 groups of quantile sketches.
_FITTED_AT_ONCE = 100


def _fit(train: DataFrame, features: Sequence[str], fit: Callable[[Column], Column]) -> dict[str, list[float | None]]:
    """``fit`` of each feature that has a value, by name."""
    found = {}
    for start in range(0, len(features), _FITTED_AT_ONCE):
        some = features[start : start + _FITTED_AT_ONCE]
        values = train.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in some])).alias("i", "x"))
        found |= {some[r["i"]]: r["fitted"] for r in values.groupBy("i").agg(fit(F.col("x")).alias("fitted")).collect()}
    return {c: fitted for c, fitted in found.items() if fitted and fitted[0] is not None}


def _scale(
    wide: DataFrame,
    features: Sequence[str],
    split_col: str,
    train_value: str,
    fit: Callable[[Column], Column],
    apply: Callable[..., Column],
) -> DataFrame:
    """Replace each feature by ``apply(value, *statistics)``, its statistics being the array ``fit(value)``."""
    known = _fit(wide.where(F.col(split_col) == F.lit(train_value)), features, fit)
    return wide.withColumns(
        {c: apply(F.col(c).cast("double"), *known[c]) if c in known else F.lit(None).cast("double") for c in features}
    )


def standard_scale(wide: DataFrame, features: Sequence[str], split_col: str = "split", train_value: str = "train") -> DataFrame:
    """(x - mean) / sample sd; x - mean when sd is 0 or undefined."""

    def scaled(x: Column, mean: float, sd: float | None) -> Column:
        return (x - mean) / sd if sd else x - mean

    return _scale(wide, features, split_col, train_value, lambda x: F.array(F.avg(x), F.stddev_samp(x)), scaled)


def min_max_scale(wide: DataFrame, features: Sequence[str], split_col: str = "split", train_value: str = "train") -> DataFrame:
    """(x - min) / (max - min) with train min and max; 0 when they are equal."""

    def scaled(x: Column, low: float, high: float) -> Column:
        return (x - low) / (high - low) if high != low else F.when(x.isNotNull(), 0.0)

    return _scale(wide, features, split_col, train_value, lambda x: F.array(F.min(x), F.max(x)), scaled)


def robust_scale(
    wide: DataFrame, features: Sequence[str], split_col: str = "split", train_value: str = "train", accuracy: int = 10000
) -> DataFrame:
    """(x - median) / (q75 - q25) with approximate train quantiles; x - median when the range is 0.

    ``percentile_approx`` keeps a bounded sketch per feature and merges
    sketches across tasks; its rank error is at most n / accuracy.
    """

    def scaled(x: Column, q25: float, median: float, q75: float) -> Column:
        return (x - median) / (q75 - q25) if q75 != q25 else x - median

    return _scale(wide, features, split_col, train_value, lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy), scaled)
