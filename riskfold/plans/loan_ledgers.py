"""Ledgers of earlier loans: how each instalment was settled, and what was known of an applicant at each earlier decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.plans.credit_features import KEY
from riskfold.sources.tables import CreditTables, load_credit_tables

LOAN = "SK_ID_PREV"
INSTALMENT = (KEY, LOAN, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")
#: An amount below this, half of the smallest unit, counts as nothing.
NOTHING = 0.0005


def instalment_ledger(payments: DataFrame) -> DataFrame:
    """One row per instalment: what was due, what was paid over all part payments, when it was settled and what is open.

    Exact copies of a row count once. Rows without a payment day or amount pay nothing, but their instalment still
    appears. Where rows disagree on the due day or amount, the greatest holds. Payments are added up by day before they are
    put in order, so an instalment with very many part payments has no more rows than days.
    """
    day, amount = F.col("DAYS_ENTRY_PAYMENT"), F.col("AMT_PAYMENT")
    paid = day.isNotNull() & amount.isNotNull()
    by_day = payments.distinct().groupBy(*INSTALMENT, F.when(paid, day).alias("day")).agg(
        F.max("DAYS_INSTALMENT").alias("due_day"),
        F.max("AMT_INSTALMENT").alias("amount_due"),
        F.count_if(paid).alias("payments"),
        F.sum(F.when(paid, amount)).alias("amount"),
    )
    instalment = Window.partitionBy(*INSTALMENT)
    missing = F.max("amount_due").over(instalment) - F.sum("amount").over(instalment.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    ledger = by_day.withColumn("settled", F.when(missing < NOTHING, F.col("day"))).groupBy(*INSTALMENT).agg(
        F.max("due_day").alias("due_day"),
        F.max("amount_due").alias("amount_due"),
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_paid"),
        F.min("settled").alias("settled_day"),
    )
    still_open = F.col("amount_due") - F.col("amount_paid")
    return ledger.withColumns({
        "days_late": F.col("settled_day") - F.col("due_day"),
        "amount_open": F.when(still_open < NOTHING, 0.0).otherwise(still_open),
    })


def _dated_history(t: CreditTables) -> DataFrame:
    """One row per applicant and day: sums over the earlier applications, credits elsewhere and payments of that day."""
    paid = t.installments_payments.where(F.col("DAYS_ENTRY_PAYMENT").isNotNull())
    events = [
        t.previous_application.select(KEY, F.col("DAYS_DECISION").cast("double").alias("day"), F.lit(1).alias("application"), (F.col("NAME_CONTRACT_STATUS") == "Refused").alias("refused")),
        t.bureau.select(KEY, F.col("DAYS_CREDIT").cast("double").alias("day"), F.lit(1).alias("credit"), F.col("AMT_CREDIT_SUM").alias("amount")),
        paid.select(
            KEY, F.col("DAYS_ENTRY_PAYMENT").alias("day"), F.lit(1).alias("payment"),
            (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("late"), (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("short"),
        ),
    ]
    every = events[0].unionByName(events[1], allowMissingColumns=True).unionByName(events[2], allowMissingColumns=True)
    return every.groupBy(KEY, "day").agg(
        F.count("application").alias("applications"), F.count_if("refused").alias("refused"),
        F.count("credit").alias("credits"), F.sum("amount").alias("amount"),
        F.count("payment").alias("payments"),
        F.sum("late").alias("late"), F.count("late").alias("late_known"), F.max("late").alias("late_max"),
        F.sum("short").alias("short"), F.count("short").alias("short_known"),
    )


def earlier_loan_training_set(t: CreditTables) -> DataFrame:
    """One row per earlier application: the applicant's history before its decision day, and how late the loan later ran.

    Everything dated is first added up by applicant and day. Running totals over those days then hold for every decision of the
    day after them, so no decision is joined with single history rows.
    """
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(before)
    history = _dated_history(t).select(
        KEY, "day", "applications",
        total("applications").alias("earlier_applications"), total("refused").alias("earlier_refused"),
        total("credits").alias("bureau_credits"), total("amount").alias("bureau_amount"), total("payments").alias("payments"),
        F.try_divide(total("late"), total("late_known")).alias("days_late_mean"), F.max("late_max").over(before).alias("days_late_max"),
        F.try_divide(total("short"), total("short_known")).alias("shortfall_mean"),
    )
    known = history.where("applications > 0").select(KEY, F.col("day").cast("long").alias("DAYS_DECISION"), *history.columns[3:])
    overdue = t.pos_cash_balance.select(LOAN, "SK_DPD_DEF").unionByName(t.credit_card_balance.select(LOAN, "SK_DPD_DEF"))
    outcome = overdue.groupBy(LOAN).agg(F.max("SK_DPD_DEF").cast("long").alias("worst_days_past_due"))
    loans = t.previous_application.select(LOAN, KEY, "DAYS_DECISION")
    found = loans.join(known, [KEY, "DAYS_DECISION"], "left").join(outcome, LOAN, "left")
    counts = ["earlier_applications", "earlier_refused", "bureau_credits", "bureau_amount", "payments"]
    return found.fillna(0, counts).select(*loans.columns, *history.columns[3:], "worst_days_past_due")


def instalment_ledger_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of all instalments."""
    return instalment_ledger(load_credit_tables(spark, base_dir).installments_payments)


def earlier_loan_training_set_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training set from all earlier applications."""
    return earlier_loan_training_set(load_credit_tables(spark, base_dir))
