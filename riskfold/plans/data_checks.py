"""Data-quality checks run before the rollups.

Each check is one small DataFrame summarising a whole table: orphaned history
rows, exact repeated rows, loans whose latest month carries conflicting
statuses, and the value counts of a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.rollups import union_all, value_counts
from riskfold.sources.schemas import CREDIT_SCHEMAS
from riskfold.sources.tables import CreditTables, load_credit_tables

# History tables and the parent key columns each one carries, in report order.
HISTORY_KEYS = (
    ("bureau", ("SK_ID_CURR",)),
    ("previous_application", ("SK_ID_CURR",)),
    ("pos_cash_balance", ("SK_ID_CURR", "SK_ID_PREV")),
    ("credit_card_balance", ("SK_ID_CURR", "SK_ID_PREV")),
    ("installments_payments", ("SK_ID_CURR", "SK_ID_PREV")),
)


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, table_name: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or missing from ``parent_keys``.

    The child is first reduced to one row per key value with its row count, so
    the join sees distinct keys only.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent_keys.select(F.col(key).alias("_pk"), F.lit(True).alias("_known")).distinct()
    joined = per_key.join(parents, per_key[key] == parents["_pk"], "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("orphan_rows"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "orphan_rows")


def orphan_history_rows(t: CreditTables) -> DataFrame:
    """Per (history table, key column): rows, and rows pointing to no known parent."""
    applicant_keys = t.application_train.select("SK_ID_CURR").unionByName(t.application_test.select("SK_ID_CURR"))
    loan_keys = t.previous_application.select("SK_ID_PREV")
    tables = t.as_dict()
    parts = []
    for name, keys in HISTORY_KEYS:
        for key in keys:
            parent = applicant_keys if key == "SK_ID_CURR" else loan_keys
            parts.append(_orphans(tables[name], key, parent, name))
    return union_all(parts)


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL) and their difference, for one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
    )


def repeated_history_rows(t: CreditTables) -> DataFrame:
    """Exact repeated rows in each of the seven tables."""
    tables = t.as_dict()
    return union_all(repeated_rows(tables[name], name) for name in CREDIT_SCHEMAS)


def conflicting_latest_status(pos_cash_balance: DataFrame) -> DataFrame:
    """Loans whose latest month has rows with two or more statuses (NULL counts as one)."""
    per_month = (
        pos_cash_balance.where(F.col("MONTHS_BALANCE").isNotNull())
        .groupBy("SK_ID_PREV", "MONTHS_BALANCE")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (
                F.count_distinct("NAME_CONTRACT_STATUS")
                + F.max(F.col("NAME_CONTRACT_STATUS").isNull().cast("int"))
            ).alias("n_statuses"),
        )
    )
    latest = per_month.groupBy("SK_ID_PREV").agg(
        F.max(F.struct("MONTHS_BALANCE", "n_rows", "n_statuses")).alias("_m")
    )
    return latest.select(
        "SK_ID_PREV",
        F.col("_m.MONTHS_BALANCE").alias("MONTHS_BALANCE"),
        F.col("_m.n_rows").cast("long").alias("n_rows"),
        F.col("_m.n_statuses").cast("long").alias("n_statuses"),
    ).where(F.col("n_statuses") >= 2)


def channel_value_counts(previous_application: DataFrame) -> DataFrame:
    """How often each CHANNEL_TYPE occurs; the NULL row counts 0."""
    return value_counts(previous_application, "CHANNEL_TYPE", "n")


def orphan_history_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows pointing to no known applicant or earlier application."""
    return orphan_history_rows(load_credit_tables(spark, base_dir))


def repeated_history_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows per table."""
    return repeated_history_rows(load_credit_tables(spark, base_dir))


def conflicting_latest_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose latest monthly snapshot carries conflicting statuses."""
    return conflicting_latest_status(load_credit_tables(spark, base_dir).pos_cash_balance)


def channel_value_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each sales channel among earlier applications."""
    return channel_value_counts(load_credit_tables(spark, base_dir).previous_application)
