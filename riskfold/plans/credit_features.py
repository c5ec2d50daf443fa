"""The credit feature blocks: one row per applicant, keyed by SK_ID_CURR.

Each block is a function of the raw tables (``CreditTables``) returning
``DataFrame(SK_ID_CURR, features...)`` with exactly one row per applicant of
``application_train`` and ``application_test``. Blocks that read only the
application tables are projections of the spine; blocks over a history table
aggregate that table per applicant first, then left-join to the spine and
apply each column's default for applicants without history.

``feature_matrix_wide`` composes the fourteen blocks of the model in order,
joined by key, never by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import (
    binary_flag,
    count_if_equal,
    cyclic_encode,
    days_to_years,
    epsilon_ratio,
    safe_ratio,
    sentinel_to_null,
    share_in,
    value_map,
    weekday_index,
    weekend_flag,
    where_equal,
    where_equal_else_zero,
    where_not_equal,
)
from riskfold.operators.rollups import (
    attach_aggregate,
    category_count_pivot,
    entity_spine,
    frequency_mean_encode,
    latest_row_per_key,
    multi_stat_rollup,
    two_level_rollup,
)
from riskfold.sources.tables import CreditTables, load_credit_tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"
NOT_EMPLOYED_DAYS = 365243

# Applicant columns passed through unchanged by the profile block, in output order.
PROFILE_PASSTHROUGH = (
    "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE", "OBS_60_CNT_SOCIAL_CIRCLE",
    "DEF_60_CNT_SOCIAL_CIRCLE", "REGION_POPULATION_RELATIVE", "REGION_RATING_CLIENT_W_CITY",
    "REG_CITY_NOT_LIVE_CITY", "CNT_CHILDREN", "CNT_FAM_MEMBERS", "FLAG_DOCUMENT_3", "FLAG_MOBIL",
    "FLAG_WORK_PHONE", "FLOORSMAX_AVG", "FLOORSMIN_AVG", "YEARS_BUILD_AVG", "APARTMENTS_AVG",
    "COMMONAREA_AVG", "LIVINGAREA_MODE", "YEARS_BEGINEXPLUATATION_MODE", "LANDAREA_MODE",
    "BASEMENTAREA_MODE", "TOTALAREA_MODE", "NONLIVINGAREA_MEDI", "AMT_REQ_CREDIT_BUREAU_MON",
    "AMT_REQ_CREDIT_BUREAU_QRT", "AMT_REQ_CREDIT_BUREAU_YEAR", "EXT_SOURCE_1", "EXT_SOURCE_2",
    "EXT_SOURCE_3",
)

# The eight applicant category columns coded by one shared dictionary.
CATEGORY_COLUMNS = (
    "NAME_CONTRACT_TYPE", "NAME_TYPE_SUITE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
)

# Bureau currency labels coded 0, 1, 2 in this order; any other value is 3.
BUREAU_CURRENCY_CODES = {"currency_1": 0, "currency_2": 1, "currency_3": 2}


def applicants(t: CreditTables) -> DataFrame:
    """Both application tables as one frame with the test label NULL."""
    return t.application_train.unionByName(t.application_test, allowMissingColumns=True)


def spine(t: CreditTables) -> DataFrame:
    """SK_ID_CURR, split and TARGET for every applicant."""
    return entity_spine(t.application_train, t.application_test, KEY, LABEL)


def spine_keys(t: CreditTables) -> DataFrame:
    return applicants(t).select(KEY)


def _attach(
    t: CreditTables, base: DataFrame | None, agg: DataFrame, defaults: dict | None, cols: Sequence[str]
) -> DataFrame:
    """Left-join a per-applicant aggregate onto ``base`` (default: the applicant keys).

    With a ``base`` the result keeps all of its columns and adds ``cols``, so
    several blocks can be attached in turn to one frame that is partitioned
    by the key once.
    """
    agg = agg.select(KEY, *cols)
    if base is None:
        return attach_aggregate(spine_keys(t), agg, KEY, defaults).select(KEY, *cols)
    return attach_aggregate(base, agg, KEY, defaults)


# ---------------------------------------------------------------- application blocks
#
# Each application block is a list of column expressions over the applicant
# rows. The block functions select them; the feature matrix selects all of
# them in one projection, so the application tables are scanned once and no
# block is joined back to another.


def profile_columns(passthrough: tuple[str, ...] = PROFILE_PASSTHROUGH) -> list[Column]:
    return [
        binary_flag("CODE_GENDER", "F").alias("isWoman"),
        binary_flag("FLAG_OWN_REALTY", "Y").alias("FLAG_OWN_REALTY"),
        *[F.col(c) for c in passthrough],
    ]


def affordability_columns() -> list[Column]:
    credit, income, annuity = F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL"), F.col("AMT_ANNUITY")
    adults = F.col("CNT_FAM_MEMBERS") - F.col("CNT_CHILDREN")
    return [
        credit.alias("AMT_CREDIT"),
        income.alias("AMT_INCOME_TOTAL"),
        annuity.alias("AMT_ANNUITY"),
        safe_ratio(credit, income).alias("credit_income_ratio"),
        safe_ratio(annuity, income).alias("annuity_income_ratio"),
        safe_ratio(credit, annuity).alias("credit_annuity_ratio"),
        safe_ratio(credit, "AMT_GOODS_PRICE").alias("credit_price_ratio"),
        epsilon_ratio(income, "CNT_CHILDREN").alias("income_per_child"),
        epsilon_ratio(credit, "CNT_CHILDREN").alias("credit_per_child"),
        safe_ratio(income, "CNT_FAM_MEMBERS").alias("income_per_person"),
        safe_ratio(credit, "CNT_FAM_MEMBERS").alias("credit_per_person"),
        safe_ratio(income, adults).alias("income_per_adult"),
        safe_ratio(credit, adults).alias("credit_per_adult"),
    ]


def timing_columns() -> list[Column]:
    return [
        weekday_index("WEEKDAY_APPR_PROCESS_START").alias("dayOfWeek"),
        F.col("HOUR_APPR_PROCESS_START"),
    ]


def goods_price_columns() -> list[Column]:
    return [
        F.col("AMT_GOODS_PRICE"),
        safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("credit_price_ratio"),
    ]


def tenure_columns(not_employed_as_null: bool = False) -> list[Column]:
    employed = F.col("DAYS_EMPLOYED")
    if not_employed_as_null:
        employed = sentinel_to_null(employed, NOT_EMPLOYED_DAYS)
    years_birth = days_to_years("DAYS_BIRTH")
    years_employed = days_to_years(employed)
    years_phone = days_to_years(sentinel_to_null("DAYS_LAST_PHONE_CHANGE", 0))
    car = F.col("OWN_CAR_AGE")
    return [
        years_birth.alias("years_birth"),
        years_employed.alias("years_employed"),
        days_to_years("DAYS_REGISTRATION").alias("years_registration"),
        days_to_years("DAYS_ID_PUBLISH").alias("years_id_publish"),
        years_phone.alias("years_last_phone_change"),
        car.alias("OWN_CAR_AGE"),
        (F.col("CNT_FAM_MEMBERS") - F.col("CNT_CHILDREN")).cast("double").alias("count_adults"),
        safe_ratio(car, years_birth).alias("car_age_birth_ratio"),
        safe_ratio(car, years_employed).alias("car_age_employment_ratio"),
        safe_ratio(years_employed, years_birth).alias("employment_birth_ratio"),
        safe_ratio(years_phone, years_birth).alias("phone_age_birth_ratio"),
        safe_ratio(years_phone, years_employed).alias("phone_age_employment_ratio"),
    ]


def applicant_profile(t: CreditTables, passthrough: tuple[str, ...] = PROFILE_PASSTHROUGH) -> DataFrame:
    """29 applicant columns unchanged plus two 0/1 flags (isWoman, FLAG_OWN_REALTY)."""
    return applicants(t).select(KEY, *profile_columns(passthrough))


def affordability_ratios(t: CreditTables) -> DataFrame:
    """Credit, income and annuity with ten affordability ratios."""
    return applicants(t).select(KEY, *affordability_columns())


def application_timing(t: CreditTables) -> DataFrame:
    """Weekday index (exact upper-case names, else NULL) and start hour."""
    return applicants(t).select(KEY, *timing_columns())


def cyclic_time_features(t: CreditTables) -> DataFrame:
    """Weekday index, weekend flag and sine/cosine of weekday (period 7) and hour (period 24)."""
    day = weekday_index("WEEKDAY_APPR_PROCESS_START")
    cos_d, sin_d = cyclic_encode(day, 7)
    cos_h, sin_h = cyclic_encode("HOUR_APPR_PROCESS_START", 24)
    return applicants(t).select(
        KEY,
        day.alias("dayOfWeek"),
        weekend_flag("WEEKDAY_APPR_PROCESS_START").alias("isOccidentalWeekend"),
        cos_d.alias("cos_dayOfWeek"),
        sin_d.alias("sin_dayOfWeek"),
        cos_h.alias("cos_hour_start"),
        sin_h.alias("sin_hour_start"),
    )


def goods_price(t: CreditTables) -> DataFrame:
    """Goods price and the credit-to-price ratio."""
    return applicants(t).select(KEY, *goods_price_columns())


def age_and_tenure(t: CreditTables, not_employed_as_null: bool = False) -> DataFrame:
    """Ages and tenures in years, adult count and five ratios between them.

    By default the not-employed marker 365243 in DAYS_EMPLOYED is kept as a
    number (about -999.98 years); ``not_employed_as_null`` reads it as missing.
    """
    return applicants(t).select(KEY, *tenure_columns(not_employed_as_null))


def age_and_tenure_unemployed_null(t: CreditTables) -> DataFrame:
    """The employment-based tenure columns with the marker 365243 read as missing."""
    return age_and_tenure(t, not_employed_as_null=True).select(
        KEY,
        "years_employed",
        "car_age_employment_ratio",
        "employment_birth_ratio",
        "phone_age_employment_ratio",
    )


# ---------------------------------------------------------------- history blocks

PRIOR_OUTCOME_DEFAULTS = {
    "p_total_consumer_loans": 0, "p_total_cash_loans": 0, "p_total_application_refused": 0,
    "p_total_application_canceled": 0, "p_total_application_approved": 0,
    "p_avg_application_refused": 0.0, "p_avg_application_approved": 0.0,
    "p_avg_application_unused": 0.0, "p_ratio_app_approved_total": 0.0,
    "p_avg_diff_asked_offered": 0.0, "p_avg_payment_schedule": 0.0, "p_avg_annuity": 0.0,
}


def _prior_outcome_aggs():
    ctype, status, amount = "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS", "AMT_APPLICATION"
    return [
        count_if_equal(ctype, "Consumer loans").alias("p_total_consumer_loans"),
        count_if_equal(ctype, "Cash loans").alias("p_total_cash_loans"),
        count_if_equal(status, "Refused").alias("p_total_application_refused"),
        count_if_equal(status, "Canceled").alias("p_total_application_canceled"),
        count_if_equal(status, "Approved").alias("p_total_application_approved"),
        F.avg(where_equal_else_zero(status, "Refused", amount)).cast("double").alias("p_avg_application_refused"),
        F.avg(where_equal_else_zero(status, "Approved", amount)).cast("double").alias("p_avg_application_approved"),
        F.avg(where_equal_else_zero(status, "Unused offer", amount)).cast("double").alias("p_avg_application_unused"),
        F.avg(share_in(status, ["Approved", "Unused offer"])).alias("p_ratio_app_approved_total"),
        F.avg(F.col("AMT_APPLICATION") - F.col("AMT_CREDIT")).alias("p_avg_diff_asked_offered"),
        F.avg("CNT_PAYMENT").alias("p_avg_payment_schedule"),
        F.avg("AMT_ANNUITY").alias("p_avg_annuity"),
        F.avg("AMT_DOWN_PAYMENT").alias("p_avg_down_payment"),
    ]


def _prior_timing_aggs():
    ctype = "NAME_CONTRACT_TYPE"
    year = F.lit(365.25)
    return [
        (F.avg(-F.col("DAYS_DECISION").cast("double")) / year).alias("p_avg_years_decision"),
        (F.avg(where_not_equal(ctype, "Revolving loans", -F.col("DAYS_FIRST_DUE"))) / year).alias(
            "p_avg_years_first_due"
        ),
        (F.avg(where_not_equal(ctype, "Revolving loans", -F.col("DAYS_LAST_DUE_1ST_VERSION"))) / year).alias(
            "p_avg_years_last_due_1st_version"
        ),
        F.avg("HOUR_APPR_PROCESS_START").cast("double").alias("p_avg_hour_start"),
        count_if_equal(ctype, "Revolving loans").alias("p_count_revolving_loans"),
    ]


PRIOR_OUTCOME_COLUMNS = (
    "p_total_consumer_loans", "p_total_cash_loans", "p_total_application_refused",
    "p_total_application_canceled", "p_total_application_approved", "p_avg_application_refused",
    "p_avg_application_approved", "p_avg_application_unused", "p_ratio_app_approved_total",
    "p_avg_diff_asked_offered", "p_avg_payment_schedule", "p_avg_annuity", "p_ratio_annuity_p_app",
    "p_avg_down_payment",
)
PRIOR_TIMING_COLUMNS = (
    "p_avg_years_decision", "p_avg_years_first_due", "p_avg_years_last_due_1st_version",
    "p_avg_hour_start", "p_count_revolving_loans",
)


def prior_applications(
    t: CreditTables, base: DataFrame | None = None, outcomes: bool = True, timing: bool = True
) -> DataFrame:
    """Outcome and/or timing measures from one aggregation of previous_application.

    ``p_ratio_annuity_p_app`` divides by the applicant's own AMT_ANNUITY, taken
    from ``base`` when given, else from the application tables.
    """
    aggs = (_prior_outcome_aggs() if outcomes else []) + (_prior_timing_aggs() if timing else [])
    agg = t.previous_application.groupBy(KEY).agg(*aggs)
    defaults = dict(PRIOR_OUTCOME_DEFAULTS) if outcomes else {}
    if timing:
        defaults["p_count_revolving_loans"] = 0
    if base is None:
        frame = applicants(t).select(KEY, F.col("AMT_ANNUITY").alias("_own_annuity"))
        own_annuity = F.col("_own_annuity")
    else:
        frame, own_annuity = base, F.col("AMT_ANNUITY")
    out = attach_aggregate(frame, agg, KEY, defaults)
    if outcomes:
        out = out.withColumn("p_ratio_annuity_p_app", safe_ratio("p_avg_payment_schedule", own_annuity))
    if base is not None:
        return out
    cols = (list(PRIOR_OUTCOME_COLUMNS) if outcomes else []) + (list(PRIOR_TIMING_COLUMNS) if timing else [])
    return out.select(KEY, *cols)


def prior_application_outcomes(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Counts, means and ratios of earlier applications by type and outcome."""
    return prior_applications(t, base, outcomes=True, timing=False)


def prior_application_timing(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Decision age, due-date ages (revolving loans left out), start hour, revolving count."""
    return prior_applications(t, base, outcomes=False, timing=True)


BUREAU_COLUMNS = (
    "b_total_prev_applications", "b_current_active_credit", "b_sold_credit", "b_bad_debt_credit",
    "b_active_applications_ratio", "b_nb_distinct_credit_type", "b_total_prev_credit",
    "b_active_credit_amount", "b_current_debt", "b_current_overdue", "b_first_credit_years_ago",
    "b_last_credit_years_ago", "b_existing_credit_close_date", "b_years_since_no_card_credit",
    "b_currency", "b_credit_days_extension",
)
BUREAU_DEFAULTS = {
    "b_total_prev_applications": 0, "b_current_active_credit": 0, "b_sold_credit": 0,
    "b_bad_debt_credit": 0, "b_active_applications_ratio": 0.0, "b_nb_distinct_credit_type": 0,
    "b_total_prev_credit": 0.0, "b_active_credit_amount": 0.0, "b_current_debt": 0.0,
    "b_current_overdue": 0.0, "b_first_credit_years_ago": 99.0, "b_last_credit_years_ago": 99.0,
    "b_existing_credit_close_date": -99.0, "b_years_since_no_card_credit": 99.0, "b_currency": 3,
    "b_credit_days_extension": 0,
}


def bureau_exposure(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Sixteen measures of each applicant's credit with other lenders."""
    active = F.col("CREDIT_ACTIVE")
    year = F.lit(365.25)
    agg = t.bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("b_total_prev_applications"),
        count_if_equal(active, "Active").alias("b_current_active_credit"),
        count_if_equal(active, "Sold").alias("b_sold_credit"),
        count_if_equal(active, "Bad debt").alias("b_bad_debt_credit"),
        F.avg(share_in(active, ["Active"])).alias("b_active_applications_ratio"),
        F.count_distinct("CREDIT_TYPE").alias("b_nb_distinct_credit_type"),
        F.sum("AMT_CREDIT_SUM").alias("b_total_prev_credit"),
        F.sum(where_equal(active, "Active", "AMT_CREDIT_SUM")).alias("b_active_credit_amount"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("b_current_debt"),
        F.sum("AMT_CREDIT_MAX_OVERDUE").alias("b_current_overdue"),
        (F.max(-F.col("DAYS_CREDIT")).cast("double") / year).alias("b_first_credit_years_ago"),
        (F.min(-F.col("DAYS_CREDIT")).cast("double") / year).alias("b_last_credit_years_ago"),
        (F.max("DAYS_CREDIT_ENDDATE") / year).alias("b_existing_credit_close_date"),
        (F.max(-F.col("DAYS_ENDDATE_FACT")) / year).alias("b_years_since_no_card_credit"),
        value_map(
            F.max_by("CREDIT_CURRENCY", F.struct("DAYS_CREDIT", "SK_ID_BUREAU")), BUREAU_CURRENCY_CODES, 3
        ).cast("int").alias("b_currency"),
        F.sum("CNT_CREDIT_PROLONG").alias("b_credit_days_extension"),
    )
    return _attach(t, base, agg, BUREAU_DEFAULTS, BUREAU_COLUMNS)


def sales_channel_size(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Mean table-wide frequency of each applicant's seller areas and sales channels."""
    prev = t.previous_application
    seller = frequency_mean_encode(prev, KEY, "SELLERPLACE_AREA", "p_avg_seller_size")
    channel = frequency_mean_encode(prev, KEY, "CHANNEL_TYPE", "p_avg_channel_size")
    with_seller = _attach(t, base, seller, None, ["p_avg_seller_size"])
    return _attach(t, with_seller, channel, None, ["p_avg_channel_size"])


CARD_COLUMNS = (
    "cb_nb_of_credit_cards", "cb_avg_atm_withdrawal_count", "cb_avg_atm_withdrawal_amount",
    "cb_sum_atm_withdrawal_amount", "cb_avg_withdrawal_count", "cb_avg_withdrawal_amount",
    "cb_avg_pos_withdrawal_count", "cb_avg_pos_withdrawal_amount", "cb_avg_day_past_due",
    "cb_avg_day_past_due_tolerated",
)


def card_usage(
    t: CreditTables, months: tuple[int, int] | None = None, base: DataFrame | None = None
) -> DataFrame:
    """Card count, average drawings by channel, total ATM drawings and days past due.

    Rows are matched to applicants by SK_ID_CURR and each row counts once,
    whatever the number of cards. ``months`` keeps only rows whose
    MONTHS_BALANCE lies in the inclusive range; the filter runs before the
    aggregation, so applicants without such rows keep their spine row.
    """
    cards = t.credit_card_balance
    if months is not None:
        cards = cards.where(F.col("MONTHS_BALANCE").between(months[0], months[1]))
    agg = cards.groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("cb_nb_of_credit_cards"),
        F.avg("CNT_DRAWINGS_ATM_CURRENT").alias("cb_avg_atm_withdrawal_count"),
        F.avg("AMT_DRAWINGS_ATM_CURRENT").alias("cb_avg_atm_withdrawal_amount"),
        F.sum("AMT_DRAWINGS_ATM_CURRENT").alias("cb_sum_atm_withdrawal_amount"),
        F.avg("CNT_DRAWINGS_CURRENT").alias("cb_avg_withdrawal_count"),
        F.avg("AMT_DRAWINGS_CURRENT").alias("cb_avg_withdrawal_amount"),
        F.avg("CNT_DRAWINGS_POS_CURRENT").alias("cb_avg_pos_withdrawal_count"),
        F.avg("AMT_DRAWINGS_POS_CURRENT").alias("cb_avg_pos_withdrawal_amount"),
        F.avg("SK_DPD").alias("cb_avg_day_past_due"),
        F.avg("SK_DPD_DEF").alias("cb_avg_day_past_due_tolerated"),
    )
    return _attach(t, base, agg, {"cb_nb_of_credit_cards": 0}, CARD_COLUMNS)


def recent_card_usage(t: CreditTables) -> DataFrame:
    """card_usage over the last three months of card history (-3 to -1)."""
    return card_usage(t, months=(-3, -1))


def card_two_level_rollup(t: CreditTables) -> DataFrame:
    """Sum over an applicant's cards of each card's highest matured-instalment count."""
    agg = two_level_rollup(
        t.credit_card_balance, KEY, "SK_ID_PREV", "CNT_INSTALMENT_MATURE_CUM", "max", "sum", "instalments_per_app"
    )
    return attach_aggregate(spine_keys(t), agg, KEY).select(KEY, "instalments_per_app")


LOAN_BALANCE_STATS = {
    "MONTHS_BALANCE": ("sum", "mean", "max", "min", "std"),
    "CNT_INSTALMENT": ("sum", "mean", "max", "min", "std"),
    "CNT_INSTALMENT_FUTURE": ("sum", "mean", "max", "min", "std"),
    "SK_DPD_DEF": ("sum", "mean", "max", "min", "std"),
    "SK_DPD": ("sum", "mean", "max", "std"),
}


def loan_balance_stats(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Twenty-five statistics of monthly instalment-loan snapshots, plus the row count."""
    agg = multi_stat_rollup(t.pos_cash_balance, KEY, LOAN_BALANCE_STATS, row_count_name="SK_ID_CURR_count")
    return _attach(t, base, agg, None, [c for c in agg.columns if c != KEY])


LOAN_SNAPSHOT_COLUMNS = (
    "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE",
    "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF",
)


def latest_loan_status(pos_cash_balance: DataFrame, columns: Sequence[str] = LOAN_SNAPSHOT_COLUMNS) -> DataFrame:
    """Each loan's latest snapshot: greatest month, then status ascending with NULL last."""
    return latest_row_per_key(
        pos_cash_balance.select(*columns),
        key="SK_ID_PREV",
        newest="MONTHS_BALANCE",
        ascending_ties=("NAME_CONTRACT_STATUS",),
    )


def loan_current_status(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """Per applicant, loans whose latest snapshot is 'Active' and 'Completed'."""
    latest = latest_loan_status(t.pos_cash_balance, ["SK_ID_PREV", KEY, "MONTHS_BALANCE", "NAME_CONTRACT_STATUS"])
    counts = category_count_pivot(
        latest, KEY, "NAME_CONTRACT_STATUS", ["Active", "Completed"], "pos_cash_NAME_CONTRACT_STATUS_"
    )
    return _attach(t, base, counts, None, [c for c in counts.columns if c != KEY])


def pos_status_month_counts(t: CreditTables) -> DataFrame:
    """Per applicant, monthly snapshots in each status; 'other' holds the rest, NULL included."""
    counts = category_count_pivot(
        t.pos_cash_balance,
        KEY,
        "NAME_CONTRACT_STATUS",
        ["Active", "Completed", "Signed", "Demand"],
        "NAME_CONTRACT_STATUS_",
        other_name="NAME_CONTRACT_STATUS_other",
    )
    return attach_aggregate(spine_keys(t), counts, KEY)


REPAYMENT_STATS = ("sum", "mean", "max", "min", "std", "count")


def repayment_rows(installments_payments: DataFrame) -> DataFrame:
    """Per payment row: shortfall and days late, neither clipped at zero."""
    return installments_payments.select(
        KEY,
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("DIFF_EXPECTED_PMT"),
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("DAYS_LATE"),
    )


def repayment_rollup(installments_payments: DataFrame) -> DataFrame:
    """Repayment statistics for every applicant key present in the payments table."""
    return multi_stat_rollup(
        repayment_rows(installments_payments),
        KEY,
        {"DIFF_EXPECTED_PMT": REPAYMENT_STATS, "DAYS_LATE": REPAYMENT_STATS},
    )


def repayment_behaviour(t: CreditTables, base: DataFrame | None = None) -> DataFrame:
    """How short and how late each applicant pays: sum, mean, max, min, std, count."""
    agg = repayment_rollup(t.installments_payments)
    return _attach(t, base, agg, None, [c for c in agg.columns if c != KEY])


def approx_distinct_credit_types(t: CreditTables, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null CREDIT_TYPE per applicant (HyperLogLog++), 0 without rows.

    The sketch has a fixed size per key, so it stays cheap where an exact
    distinct count would have to keep every value of a key.
    """
    agg = t.bureau.groupBy(KEY).agg(
        F.approx_count_distinct("CREDIT_TYPE", rsd=relative_sd).alias("approx_nb_distinct_credit_type")
    )
    return attach_aggregate(spine_keys(t), agg, KEY, {"approx_nb_distinct_credit_type": 0}).select(
        KEY, "approx_nb_distinct_credit_type"
    )


def history_id_means(t: CreditTables) -> DataFrame:
    """Mean bureau and earlier-application identifiers per applicant (an identifier leak, opt-in)."""
    bureau = t.bureau.groupBy(KEY).agg(F.avg("SK_ID_BUREAU").alias("avg_magic_id_bureau"))
    prev = t.previous_application.groupBy(KEY).agg(F.avg("SK_ID_PREV").alias("avg_magic_id_prev"))
    return attach_aggregate(attach_aggregate(spine_keys(t), bureau, KEY), prev, KEY).select(
        KEY, "avg_magic_id_bureau", "avg_magic_id_prev"
    )


# ---------------------------------------------------------------- query entry points


def _query(block: Callable[[CreditTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return block(load_credit_tables(spark, base_dir))

    run.__name__ = block.__name__
    run.__doc__ = block.__doc__
    return run


def entity_spine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every train and test applicant with split and label."""
    return spine(load_credit_tables(spark, base_dir))


def latest_loan_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest monthly snapshot of every instalment loan."""
    return latest_loan_status(load_credit_tables(spark, base_dir).pos_cash_balance)


applicant_profile_query = _query(applicant_profile)
affordability_ratios_query = _query(affordability_ratios)
application_timing_query = _query(application_timing)
cyclic_time_features_query = _query(cyclic_time_features)
goods_price_query = _query(goods_price)
age_and_tenure_query = _query(age_and_tenure)
age_and_tenure_unemployed_null_query = _query(age_and_tenure_unemployed_null)
prior_application_outcomes_query = _query(prior_application_outcomes)
prior_application_timing_query = _query(prior_application_timing)
bureau_exposure_query = _query(bureau_exposure)
sales_channel_size_query = _query(sales_channel_size)
card_usage_query = _query(card_usage)
recent_card_usage_query = _query(recent_card_usage)
card_two_level_rollup_query = _query(card_two_level_rollup)
loan_balance_stats_query = _query(loan_balance_stats)
loan_current_status_query = _query(loan_current_status)
pos_status_month_counts_query = _query(pos_status_month_counts)
repayment_behaviour_query = _query(repayment_behaviour)
history_id_means_query = _query(history_id_means)
approx_distinct_credit_types_query = _query(approx_distinct_credit_types)
