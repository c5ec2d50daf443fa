"""A feature matrix from the user's own ordered list of steps.

A step is a name and a function. It receives all applicants with their labels and folds, and the credit tables, and
returns a table with the applicants' key and its features. Steps can be left out, reordered and added freely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans import credit_features as cf
from riskfold.plans.credit_encodings import applicant_categories, application_folds
from riskfold.plans.feature_matrix import HISTORY_BLOCKS, KEY, LABEL
from riskfold.plans.monthly_credit_history import bureau_balance_rollup
from riskfold.sources.tables import CreditTables, load_credit_tables, read_table


@dataclass(frozen=True)
class StepInputs:
    """What a step can use: ``applicants`` (key, split, label, fold; the last two are NULL for test), the credit tables, and any
    other table of the data folder by name."""

    applicants: DataFrame
    tables: CreditTables
    read: Callable[[str], DataFrame]


@dataclass(frozen=True)
class FeatureStep:
    name: str
    build: Callable[[StepInputs], DataFrame]


def _block(name: str, block: Callable[[CreditTables], DataFrame]) -> FeatureStep:
    return FeatureStep(name, lambda given: block(given.tables))


#: The blocks of the standard matrix, in its order.
STANDARD_STEPS = (
    _block("applicant_profile", cf.applicant_profile),
    _block("applicant_categories", applicant_categories),
    _block("affordability_ratios", cf.affordability_ratios),
    _block("application_timing", cf.application_timing),
    _block("goods_price", cf.goods_price),
    _block("age_and_tenure", cf.age_and_tenure),
    *(_block(name, block) for name, block in HISTORY_BLOCKS),
)
HISTORY_IDS = _block("history_id_means", cf.history_id_means)
MONTHLY_CREDIT_HISTORY = FeatureStep(
    "bureau_balance_rollup", lambda given: bureau_balance_rollup(given.applicants, given.tables.bureau, given.read("bureau_balance"))
)


def build_matrix(given: StepInputs, steps: Sequence[FeatureStep]) -> DataFrame:
    """(key, split, label, feature, value) for every applicant and every feature of the steps.

    Of features with the same name the later step's is kept. Names are compared exactly, and may equal those of the key
    columns' companions. Applicants for whom a step has no row get NULL; a step that returns an applicant twice fails the job.
    Each step's rows are joined to the applicants apart from the others', so a task needs no more memory for a longer list.
    """
    frames = [step.build(given) for step in steps]
    supplier = {name: i for i, frame in enumerate(frames) for name in frame.columns if name != KEY}
    applicants, parts = given.applicants.select(KEY, "split", LABEL), []
    for i, (step, frame) in enumerate(zip(steps, frames, strict=True)):
        names = [name for name in frame.columns if supplier.get(name) == i]
        if not names:
            continue
        column = lambda name: frame[f"`{name}`"].cast("double")
        # Positions as names, so that no step's name can clash with another column.
        own = frame.select(KEY, F.struct(*(column(name).alias(f"v{k}") for k, name in enumerate(names))).alias("own"))
        message = F.lit(f"step {step.name} returned an applicant more than once")
        once = own.groupBy(KEY).agg(F.first("own").alias("own"), F.count("*").alias("n"))
        once = once.where(F.when(F.col("n") > 1, F.raise_error(message)).otherwise(F.lit(True))).drop("n")
        values = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(f"own.v{k}").alias("value")) for k, name in enumerate(names)))
        parts.append(applicants.join(once, KEY, "left").select(KEY, "split", LABEL, F.inline(values)))
    if not parts:
        return applicants.select(KEY, "split", LABEL, F.lit("").alias("feature"), F.lit(None).cast("double").alias("value")).limit(0)
    return reduce(DataFrame.unionAll, parts)


def step_inputs(spark: SparkSession, base_dir: str) -> StepInputs:
    tables = load_credit_tables(spark, base_dir)
    folds = application_folds(tables).select(KEY, "fold")
    return StepInputs(cf.spine(tables).join(folds, KEY, "left"), tables, partial(read_table, spark, base_dir))


def custom_step_matrix(spark: SparkSession, base_dir: str, steps: Sequence[FeatureStep] = (*STANDARD_STEPS, HISTORY_IDS, MONTHLY_CREDIT_HISTORY)) -> DataFrame:
    """The standard features, the means of history identifiers, and the monthly history of outside credits."""
    return build_matrix(step_inputs(spark, base_dir), steps)
