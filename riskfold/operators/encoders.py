"""Category encoders: ordinal dictionaries, label codes and target encodings.

Dictionaries are DataFrames ``(column_name, value, code)`` fitted with one pass
over the long (unpivoted) form of the category columns. A dictionary has one
row per distinct value, so its size follows the number of categories, not the
number of rows. It is applied with one join per column.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import even_bucket, exclusive_running_sum
from riskfold.session import shared_dir


def to_long(df: DataFrame, key: str | Sequence[str], columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(key..., extra..., column_name, value) with one row per input row and column."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, *extra, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [*keys, *extra], list(columns), "column_name", "value"
    )


def fit_ordinal_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code): code is the value's zero-based position among the
    column's distinct values in binary (code-point) order, NULL counted once and first."""
    distinct = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    ).distinct()
    ranked = exclusive_running_sum(
        even_bucket(distinct, ["column_name"], "value", "_bucket"), ["column_name"], "_bucket", [F.col("value").asc_nulls_first()], F.lit(1), "_pos"
    )
    return ranked.select("column_name", "value", F.col("_pos").cast("int").alias("code"))


def apply_dictionary(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str], null_safe: bool = True, unseen_error: bool = False
) -> DataFrame:
    """Replace each listed column by its code; other columns are kept in place.

    NULL matches the dictionary's NULL entry when ``null_safe``. Values absent
    from the dictionary give NULL, or fail the job naming the column when
    ``unseen_error`` is set. There is one join per column, which adaptive
    execution broadcasts or shuffles by the dictionary's measured size.
    """
    out = df
    for c in columns:
        entries = dictionary.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        )
        value, code = F.col(c).cast("string"), F.col(f"_code_{c}")
        out = out.join(entries, value.eqNullSafe(F.col(f"_v_{c}")) if null_safe else value == F.col(f"_v_{c}"), "left")
        if unseen_error:
            out = out.where(_unseen_guard(c, code))
    return out.select(*[F.col(f"_code_{c}").cast("int").alias(c) if c in columns else F.col(c) for c in df.columns])


def _unseen_guard(c: str, code) -> "F.Column":
    """A filter condition that fails the job on a value the dictionary does not know.

    It is a filter, not part of the coded column, so the check runs even
    when a later step prunes the column (a row count, for example).
    """
    return F.when(
        code.isNull(), F.raise_error(F.lit(f"value not seen when fitting the dictionary, in column {c}"))
    ).otherwise(F.lit(True))


def stored_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary as a table in the shared folder, so that it is fitted once however many columns are coded."""
    path = shared_dir(dictionary.sparkSession, "dictionaries", uuid.uuid4().hex)
    dictionary.write.parquet(path)
    return dictionary.sparkSession.read.parquet(path)


def label_encode(
    train: DataFrame, other: DataFrame, columns: Sequence[str], missing_text: str = "nan", unseen_error: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Code string columns with a dictionary fitted on ``train`` only.

    NULL is first replaced by ``missing_text``; codes are positions among the
    train values in binary order. A value of ``other`` unseen in train gets NULL, or fails
    the job with the column's name when ``unseen_error`` is set. Returns (train coded, other coded, dictionary).
    """
    filled_train = train.fillna(missing_text, subset=list(columns))
    filled_other = other.fillna(missing_text, subset=list(columns))
    dictionary = stored_dictionary(fit_ordinal_dictionary(filled_train, columns))
    return (
        apply_dictionary(filled_train, dictionary, columns, null_safe=False),
        apply_dictionary(filled_other, dictionary, columns, null_safe=False, unseen_error=unseen_error),
        dictionary,
    )


def unseen_values(other: DataFrame, dictionary: DataFrame, columns: Sequence[str], missing_text: str = "nan") -> DataFrame:
    """(column_name, value, rows): the values of ``other`` that the dictionary lacks, and how many rows have them."""
    values = to_long(other.fillna(missing_text, subset=list(columns)), [], columns).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    return values.join(dictionary, ["column_name", "value"], "left_anti")


def category_target_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(column_name, value, n_applicants, n_defaults, default_rate), NULL a value of its own."""
    long = to_long(df, [], columns, extra=[label])
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_applicants"),
        F.count_if(F.col(label) == 1).alias("n_defaults"),
        (F.count_if(F.col(label) == 1) / F.count(F.lit(1))).cast("double").alias("default_rate"),
    )


def oof_target_encode(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label: str,
    fold: str,
    split: str = "split",
    train_value: str = "train",
) -> DataFrame:
    """Out-of-fold target encoding of category columns, as ``<column>_te``.

    For a labelled row in fold f, the mean label over labelled rows of other
    folds with the same value; for other rows, over all labelled rows with the
    value. NULL is one value. The rates are stored as a small table with one row
    per (column, value, fold), and one without a fold for the other rows, so that
    each column takes a single join, planned by the stored table's size.
    """
    stats = (
        to_long(df.where(F.col(split) == F.lit(train_value)), [], columns, extra=[label, fold])
        .groupBy("column_name", "value", F.col(fold).alias("fold"))
        .agg(F.sum(F.col(label).cast("double")).alias("s"), F.count(F.col(label)).alias("n"))
    )
    own_folds = F.collect_list(F.when(F.col("fold").isNotNull(), F.struct("fold", F.coalesce("s", F.lit(0.0)).alias("s"), "n")))
    no_fold = F.array(F.struct(F.lit(None).cast(df.schema[fold].dataType).alias("fold"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n")))
    rates = (
        stats.groupBy("column_name", "value")
        .agg(F.sum("s").alias("total"), F.sum("n").alias("rows"), own_folds.alias("folds"))
        .select("column_name", "value", "total", "rows", F.explode(F.concat("folds", no_fold)).alias("left_out"))
        .select("column_name", "value", "left_out.fold", F.try_divide(F.col("total") - F.col("left_out.s"), (F.col("rows") - F.col("left_out.n")).cast("double")).alias("rate"))
    )
    path = shared_dir(df.sparkSession, "target-rates", uuid.uuid4().hex)
    rates.write.partitionBy("column_name").parquet(path)
    stored = df.sparkSession.read.schema(rates.schema).parquet(path)
    out = df
    own_fold = F.when(F.col(split) == F.lit(train_value), F.col(fold))
    for c in columns:
        rate = stored.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("fold").alias("_fold"), F.col("rate").alias(f"{c}_te")
        )
        same = F.col(c).cast("string").eqNullSafe(F.col("_value")) & own_fold.eqNullSafe(F.col("_fold"))
        out = out.join(rate, same, "left").drop("_value", "_fold")
    return out


def one_hot_encode(df: DataFrame, col: str, values: Sequence[str], prefix: str | None = None, drop: bool = True) -> DataFrame:
    """One 0/1 column ``<prefix><value>`` per listed value; NULL and unlisted values give all zeros.

    The values are explicit (fitted elsewhere, e.g. the distinct values of a
    training table), so every output column exists even when a value is absent.
    """
    prefix = f"{col}_" if prefix is None else prefix
    out = df.withColumns(
        {f"{prefix}{v}": F.when(F.col(col) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("int") for v in values}
    )
    return out.drop(col) if drop else out
