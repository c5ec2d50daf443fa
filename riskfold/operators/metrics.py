"""ROC AUC as DataFrame jobs, exact or binned, for many score groups at once.

Exact AUC with ties counting half: group rows by (group, score) into positive
and negative counts p and n; then

    AUC = sum(p * (negatives with a lower score + n / 2)) / (P * N)

and NULL when a class is absent. The "negatives with a lower score" is a
running sum in score order, computed with evenly filled buckets
(``exclusive_running_sum``) so one large group is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.ranking import even_bucket, exclusive_running_sum


def exact_auc(
    df: DataFrame, group_cols: Sequence[str], score: str, label: str, positive: int = 1
) -> DataFrame:
    """Per group: n_rows, n_positive and exact auc over rows with a non-null score."""
    group_cols = list(group_cols)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == positive).alias("_p"),
        F.count_if(F.col(label) != positive).alias("_n"),
    )
    bucketed = even_bucket(counts, group_cols, score, "_bucket")
    below = exclusive_running_sum(bucketed, group_cols, "_bucket", [score], "_n", "_neg_below")
    return _auc_from_counts(below, group_cols)


def _auc_from_counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    agg = df.groupBy(*group_cols).agg(
        F.sum(F.col("_p") + F.col("_n")).alias("n_rows"),
        F.sum("_p").alias("n_positive"),
        F.sum("_n").alias("_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_neg_below") + F.col("_n") / F.lit(2.0))).alias("_num"),
    )
    return agg.select(
        *group_cols,
        F.col("n_rows").cast("long"),
        F.col("n_positive").cast("long"),
        F.when(
            (F.col("n_positive") > 0) & (F.col("_neg") > 0),
            F.col("_num") / (F.col("n_positive").cast("double") * F.col("_neg").cast("double")),
        ).alias("auc"),
    )


def exact_auc_of_columns(df: DataFrame, columns: Sequence[str], label: str, name_col: str = "feature") -> DataFrame:
    """Exact AUC of each score column against the label, one row per column."""
    long = df.select(label, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [label], list(columns), name_col, "_score"
    )
    return exact_auc(long, [name_col], "_score", label)


def binned_auc_of_columns(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int = 1000, name_col: str = "feature"
) -> DataFrame:
    """AUC of each score column from at most ``n_bins`` quantile thresholds.

    Scores are cut at approximate quantiles (``QuantileDiscretizer``) and
    each bin is treated as one tied score. The running sum over at most
    ``n_bins`` bins per column is a small window.
    """
    columns = list(columns)
    cast = df.select(label, *[F.col(c).cast("double").alias(c) for c in columns])
    disc = QuantileDiscretizer(
        inputCols=columns,
        outputCols=[f"_bin_{c}" for c in columns],
        numBuckets=n_bins,
        relativeError=1.0 / (10 * n_bins),
        handleInvalid="keep",
    ).fit(cast)
    binned = disc.transform(cast)
    long = binned.select(
        label,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name_col), F.col(c).alias("_score"), F.col(f"_bin_{c}").alias("_bin"))
                    for c in columns
                ]
            )
        ).alias("_s"),
    ).select(label, "_s.*")
    counts = (
        long.where(F.col("_score").isNotNull() & F.col(label).isNotNull())
        .groupBy(name_col, "_bin")
        .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n"))
    )
    w = Window.partitionBy(name_col).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_neg_below", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return _auc_from_counts(below, [name_col])
