"""Features from the monthly history of credits with other lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.credit_features import KEY, spine
from riskfold.sources.tables import load_credit_tables, read_table

#: 0 is paid on time, 1 to 5 ever longer past due, C closed, X unknown.
STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")


def months_by_status(balances: DataFrame) -> DataFrame:
    """One row per credit: in how many months it had each status.

    Repeated rows count once. A month delivered with two statuses counts in both; any other status, and none,
    counts as ``other``.
    """
    status = F.when(F.col("STATUS").isin(*STATUSES), F.col("STATUS")).otherwise("other")
    had = lambda s: F.max((status == s).cast("long")).alias(s)
    months = balances.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(*map(had, (*STATUSES, "other")))
    return months.groupBy("SK_ID_BUREAU").agg(*[F.sum(s).alias(s) for s in (*STATUSES, "other")])


def bureau_balance_rollup(applicants: DataFrame, bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Per applicant, the number of credits with a monthly history and their months by status: sum, mean and maximum over credits."""
    credits = bureau.select(KEY, "SK_ID_BUREAU").distinct().join(months_by_status(balances), "SK_ID_BUREAU")
    stats = [f(s).alias(f"bb_months_{s}_{name}") for s in (*STATUSES, "other") for name, f in (("sum", F.sum), ("mean", F.avg), ("max", F.max))]
    rolled = credits.groupBy(KEY).agg(F.count("*").alias("bb_credits"), *stats)
    return applicants.select(KEY).join(rolled, KEY, "left").fillna(0, ["bb_credits"])


def bureau_balance_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly credit history of every applicant."""
    t = load_credit_tables(spark, base_dir)
    return bureau_balance_rollup(spine(t), t.bureau, read_table(spark, base_dir, "bureau_balance"))
