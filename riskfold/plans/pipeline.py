"""User extension points: chained feature steps, SQL feature steps and column transformers.

- ``feature_pipeline`` applies feature steps left to right (each a function of
  a DataFrame returning a DataFrame).
- ``sql_feature_step`` runs a user's SQL over named tables and attaches its
  per-applicant result to the spine by key; the SQL must return the key once
  per applicant.
- ``column_transform`` fits a list of (columns, transformer) pairs on the
  training rows and applies them to every row, keeping only the listed
  columns, with one named output column per input column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import Imputer, QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.plans.credit_features import KEY, spine
from riskfold.sources.tables import load_credit_tables


def feature_pipeline(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Compose feature steps, applied from left to right."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run


def sql_feature_step(
    spark: SparkSession, base: DataFrame, sql: str, key: str = KEY, **tables: DataFrame
) -> DataFrame:
    """Left-join the result of ``sql`` (tables passed as ``{name}`` placeholders) to ``base`` by key.

    The SQL result must hold ``key`` at most once per value; a repeated key
    fails the job instead of multiplying the applicant's row.
    """
    result = spark.sql(sql, **tables)
    if key not in result.columns:
        raise ValueError(f"the feature SQL must return the key column {key}")
    counted = result.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    checked = counted.where(
        F.when(F.col("_n") > 1, F.raise_error(F.lit(f"feature SQL returned a {key} more than once"))).otherwise(F.lit(True))
    ).drop("_n")
    return base.join(checked, key, "left")


# An example of a user-written step: overdue outside credit per applicant.
OVERDUE_BUREAU_SQL = """
SELECT SK_ID_CURR,
       count_if(CREDIT_DAY_OVERDUE > 0) AS b_n_overdue_credits,
       max(CREDIT_DAY_OVERDUE) AS b_max_days_overdue
FROM {bureau}
GROUP BY SK_ID_CURR
"""


def sql_feature_step_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spine with the example overdue-credit SQL step attached."""
    t = load_credit_tables(spark, base_dir)
    return sql_feature_step(spark, spine(t), OVERDUE_BUREAU_SQL, bureau=t.bureau)


TRANSFORMERS = ("passthrough", "impute_median", "standard", "min_max", "quantile_bins")


def _scaled(train: DataFrame, columns: Sequence[str], kind: str) -> list[Column]:
    """Columns scaled by statistics of the non-NULL training values; NULL stays NULL and a constant becomes 0."""
    low, width = (F.avg, F.stddev_samp) if kind == "standard" else (F.min, lambda c: F.max(c) - F.min(c))
    fitted = train.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in columns for name, f in (("low", low), ("width", width))]).first()
    return [((F.col(c) - F.lit(fitted[f"low_{c}"])) / F.lit(fitted[f"width_{c}"] or 1.0)).alias(f"{c}_{kind}") for c in columns]


def column_transform(
    df: DataFrame,
    specs: Sequence[tuple[Sequence[str], str | Estimator | Transformer | Sequence[Estimator | Transformer]]],
    key: str = KEY,
    split_col: str = "split",
    train_value: str = "train",
) -> DataFrame:
    """Fit each (columns, transformer) on the training rows and apply it to all rows.

    A transformer is a name from TRANSFORMERS, or any Spark ML estimator or
    transformer, or a list of them applied one after another. Output: key, split,
    one column ``<column>_<transformer>`` per column of a named transformer (the
    column itself for passthrough), and for Spark ML stages the last one's output.
    Unlisted columns are dropped.
    """
    is_train = F.col(split_col) == F.lit(train_value)
    outputs = []
    for columns, kind in specs:
        columns = list(columns)
        if kind == "passthrough":
            outputs += [F.col(c) for c in columns]
            continue
        if kind in ("standard", "min_max"):
            outputs += _scaled(df.where(is_train), columns, kind)
            continue
        names = [f"{c}_{kind}" for c in columns]
        if kind == "impute_median":
            stages = [Imputer(strategy="median", inputCols=columns, outputCols=names)]
        elif kind == "quantile_bins":
            stages = [QuantileDiscretizer(inputCols=columns, outputCols=names, numBuckets=10, handleInvalid="keep")]
        elif isinstance(kind, str):
            raise ValueError(f"unknown transformer {kind}; use one of {TRANSFORMERS}")
        else:
            stages = [kind] if isinstance(kind, (Estimator, Transformer)) else list(kind)
            last = stages[-1]
            names = last.getOutputCols() if last.hasParam("outputCols") and last.isSet("outputCols") else [last.getOutputCol()]
        df = Pipeline(stages=stages).fit(df.where(is_train)).transform(df)
        outputs += [F.col(c) for c in names]
    return df.select(F.col(key), F.col(split_col), *outputs)


# An example choice of transformers over a few applicant columns.
EXAMPLE_TRANSFORMS = (
    (("AMT_INCOME_TOTAL", "AMT_CREDIT"), "standard"),
    (("EXT_SOURCE_1", "EXT_SOURCE_3", "OWN_CAR_AGE"), "impute_median"),
    (("DAYS_BIRTH", "DAYS_REGISTRATION"), "min_max"),
    (("REGION_POPULATION_RELATIVE",), "quantile_bins"),
)


def column_transform_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example transformers fitted on train applicants and applied to train and test."""
    t = load_credit_tables(spark, base_dir)
    rows = t.application_train.withColumn("split", F.lit("train")).unionByName(
        t.application_test.withColumn("split", F.lit("test")), allowMissingColumns=True
    )
    return column_transform(rows, EXAMPLE_TRANSFORMS)
