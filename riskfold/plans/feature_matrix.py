"""The applicant feature matrix: fourteen feature steps composed by key.

``feature_matrix_wide`` gives one row per applicant with SK_ID_CURR, split,
TARGET and the 153 features in block order. The six application-only blocks
are one projection of the applicant rows plus the category dictionary joins;
each history block aggregates its table per applicant and is joined by key.
Every block output is hash-partitioned and sorted on SK_ID_CURR, so the chain
of key joins needs no further exchange.

``feature_matrix_long`` is the same table unpivoted to (applicant, feature,
value) rows, and ``assemble_features`` packs the features into one array.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.encoders import apply_dictionary
from riskfold.operators.scaling import min_max_scale, robust_scale, standard_scale
from riskfold.plans import credit_features as cf
from riskfold.plans.credit_encodings import saved_category_dictionary
from riskfold.session import ensure_checkpoint_dir
from riskfold.sources.tables import CreditTables, load_credit_tables

KEY, LABEL = cf.KEY, cf.LABEL
ID_COLUMNS = (KEY, "split", LABEL)

# History blocks in pipeline order after the application blocks.
HISTORY_BLOCKS: tuple[tuple[str, Callable[[CreditTables], DataFrame]], ...] = (
    ("prior_application_outcomes", cf.prior_application_outcomes),
    ("bureau_exposure", cf.bureau_exposure),
    ("prior_application_timing", cf.prior_application_timing),
    ("sales_channel_size", cf.sales_channel_size),
    ("card_usage", cf.card_usage),
    ("loan_balance_stats", cf.loan_balance_stats),
    ("loan_current_status", cf.loan_current_status),
    ("repayment_behaviour", cf.repayment_behaviour),
)

APPLICATION_BLOCKS = (
    "applicant_profile",
    "applicant_categories",
    "affordability_ratios",
    "application_timing",
    "goods_price",
    "age_and_tenure",
)

BLOCK_NAMES = APPLICATION_BLOCKS + tuple(name for name, _ in HISTORY_BLOCKS)


def labelled_applicants(t: CreditTables) -> DataFrame:
    """Both application tables with split and TARGET (NULL for test)."""
    return t.application_train.withColumn("split", F.lit("train")).unionByName(
        t.application_test.withColumn("split", F.lit("test")), allowMissingColumns=True
    )


def application_features(t: CreditTables, dictionary: DataFrame | None = None) -> DataFrame:
    """The six application blocks in one projection: SK_ID_CURR, split, TARGET, features."""
    if dictionary is None:
        dictionary = saved_category_dictionary(t)
    projected = labelled_applicants(t).select(
        KEY,
        "split",
        F.col(LABEL).cast("int").alias(LABEL),
        *cf.profile_columns(),
        *[F.col(c) for c in cf.CATEGORY_COLUMNS],
        *cf.affordability_columns(),
        *cf.timing_columns(),
        F.col("AMT_GOODS_PRICE"),
        *cf.tenure_columns(),
    )
    return apply_dictionary(projected, dictionary, cf.CATEGORY_COLUMNS)


def block_frames(t: CreditTables, dictionary: DataFrame | None = None) -> dict[str, DataFrame]:
    """Each of the fourteen blocks as its own keyed frame (SK_ID_CURR, features)."""
    from riskfold.plans.credit_encodings import applicant_categories

    frames = {
        "applicant_profile": cf.applicant_profile(t),
        "applicant_categories": applicant_categories(t, dictionary),
        "affordability_ratios": cf.affordability_ratios(t),
        "application_timing": cf.application_timing(t),
        "goods_price": cf.goods_price(t),
        "age_and_tenure": cf.age_and_tenure(t),
    }
    frames.update({name: fn(t) for name, fn in HISTORY_BLOCKS})
    return frames


def feature_columns_of(frames: dict[str, DataFrame]) -> list[str]:
    """Feature names in block order, each name once (the first block that has it wins)."""
    seen: list[str] = []
    for name in BLOCK_NAMES:
        for c in frames[name].columns:
            if c != KEY and c not in seen:
                seen.append(c)
    return seen


def feature_matrix_wide(t: CreditTables, dictionary: DataFrame | None = None) -> DataFrame:
    """SK_ID_CURR, split, TARGET and the 153 features, one row per applicant.

    The history blocks are attached one after another to the application
    projection: each aggregates its table per applicant and is left-joined on
    the key, so the applicant rows are shuffled by key once and every later
    join reuses that partitioning. The two previous_application blocks share
    one aggregation.
    """
    wide = application_features(t, dictionary)
    wide = cf.prior_applications(t, wide, outcomes=True, timing=True)
    wide = cf.bureau_exposure(t, wide)
    wide = cf.sales_channel_size(t, wide)
    wide = cf.card_usage(t, base=wide)
    wide = cf.loan_balance_stats(t, wide)
    wide = cf.loan_current_status(t, wide)
    wide = cf.repayment_behaviour(t, wide)
    return wide.select(*ID_COLUMNS, *FEATURES)


def to_long(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features to (SK_ID_CURR, split, TARGET, feature, value double).

    An exploded array takes about half the time of ``unpivot``, which has a projection of its own for every feature.
    """
    values = F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("place", "value")
    names = F.array(*[F.lit(f) for f in features])
    return wide.select(*ID_COLUMNS, values).select(*ID_COLUMNS, F.get(names, F.col("place")).alias("feature"), "value")


def feature_matrix_long(t: CreditTables) -> DataFrame:
    """The feature matrix in long form: one row per applicant and feature."""
    return to_long(feature_matrix_wide(t), FEATURES)


def assemble_features(wide: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """SK_ID_CURR, split, TARGET and ``features``: array<double> in matrix order, NULL as NaN."""
    features = list(features or FEATURES)
    slots = [
        F.when(F.col(c).isNull(), F.lit(float("nan"))).otherwise(F.col(c).cast("double")) for c in features
    ]
    return wide.select(*ID_COLUMNS, F.array(*slots).alias("features"))


# The 153 feature names in matrix order; fixed by the block definitions.
FEATURES: tuple[str, ...] = (
    "isWoman", "FLAG_OWN_REALTY", *cf.PROFILE_PASSTHROUGH,
    *cf.CATEGORY_COLUMNS,
    "AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_ANNUITY", "credit_income_ratio", "annuity_income_ratio",
    "credit_annuity_ratio", "credit_price_ratio", "income_per_child", "credit_per_child",
    "income_per_person", "credit_per_person", "income_per_adult", "credit_per_adult",
    "dayOfWeek", "HOUR_APPR_PROCESS_START",
    "AMT_GOODS_PRICE",
    "years_birth", "years_employed", "years_registration", "years_id_publish",
    "years_last_phone_change", "OWN_CAR_AGE", "count_adults", "car_age_birth_ratio",
    "car_age_employment_ratio", "employment_birth_ratio", "phone_age_birth_ratio",
    "phone_age_employment_ratio",
    *cf.PRIOR_OUTCOME_COLUMNS,
    *cf.BUREAU_COLUMNS,
    *cf.PRIOR_TIMING_COLUMNS,
    "p_avg_seller_size", "p_avg_channel_size",
    *cf.CARD_COLUMNS,
    *[f"{c}_{s}" for c, stats in cf.LOAN_BALANCE_STATS.items() for s in stats], "SK_ID_CURR_count",
    "pos_cash_NAME_CONTRACT_STATUS_Active", "pos_cash_NAME_CONTRACT_STATUS_Completed",
    *[f"{c}_{s}" for c in ("DIFF_EXPECTED_PMT", "DAYS_LATE") for s in cf.REPAYMENT_STATS],
)


def feature_matrix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 153-feature table in long form."""
    return feature_matrix_long(load_credit_tables(spark, base_dir))


def assemble_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One array of the 153 features per applicant."""
    return assemble_features(feature_matrix_wide(load_credit_tables(spark, base_dir)))


def _scaled(spark: SparkSession, base_dir: str, scaler: Callable[..., DataFrame]) -> DataFrame:
    """The scaled matrix in long form.

    Scalers read the matrix twice (statistics, then rows); checkpointing it
    first keeps the 153-feature plan from running twice and cuts its lineage.
    """
    ensure_checkpoint_dir(spark)
    wide = feature_matrix_wide(load_credit_tables(spark, base_dir)).checkpoint()
    return to_long(scaler(wide, FEATURES), FEATURES).select(KEY, "split", "feature", "value")


def standard_scale_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature standardised with train means and sample standard deviations."""
    return _scaled(spark, base_dir, standard_scale)


def min_max_scale_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature rescaled to the train range."""
    return _scaled(spark, base_dir, min_max_scale)


def robust_scale_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature centred on the train median and scaled by the train interquartile range."""
    return _scaled(spark, base_dir, robust_scale)


def features_for_keys(t: CreditTables, keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Wide feature rows of the applicants in ``keys`` only, from the full tables.

    Per-applicant history is cut to those keys by a semi-join before any
    aggregation, so the work follows the number of applicants asked for.
    previous_application stays whole because seller and channel frequencies
    are taken over the whole table, and the caller's ``dictionary`` keeps
    category codes equal to a full run's.
    """
    keys = keys.select(KEY).distinct()

    def mine(df: DataFrame) -> DataFrame:
        return df.join(keys, KEY, "left_semi")

    scoped = CreditTables(
        application_train=mine(t.application_train),
        application_test=mine(t.application_test),
        bureau=mine(t.bureau),
        previous_application=t.previous_application,
        pos_cash_balance=mine(t.pos_cash_balance),
        credit_card_balance=mine(t.credit_card_balance),
        installments_payments=mine(t.installments_payments),
    )
    return feature_matrix_wide(scoped, dictionary)
