"""Encodings, splits and score checks of the applicant tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.encoders import (
    apply_dictionary,
    category_target_rates,
    fit_ordinal_dictionary,
    label_encode,
    oof_target_encode,
    stored_dictionary,
    unseen_values,
)
from riskfold.operators.metrics import binned_auc_of_columns, exact_auc_of_columns
from riskfold.operators.splits import holdout_split, stratified_folds
from riskfold.plans.credit_features import CATEGORY_COLUMNS, KEY, LABEL, applicants
from riskfold.sources.tables import CreditTables, load_credit_tables

log = logging.getLogger(__name__)

EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
#: Unseen values that are logged; the report itself has all.
MOST_LOGGED = 1000
N_FOLDS = 7
FOLD_SEED = 1337
HOLDOUT_SEED = 42
HOLDOUT_SHARE = 0.2


def category_dictionary(t: CreditTables) -> DataFrame:
    """One dictionary over both application tables: (column_name, value, code)."""
    return fit_ordinal_dictionary(applicants(t), CATEGORY_COLUMNS)


def saved_category_dictionary(t: CreditTables) -> DataFrame:
    """The same dictionary, fitted once and read back wherever a column is coded."""
    return stored_dictionary(category_dictionary(t))


def applicant_categories(t: CreditTables, dictionary: DataFrame | None = None) -> DataFrame:
    """The eight category columns as codes from the shared dictionary.

    With a saved ``dictionary``, values it does not know give NULL.
    """
    if dictionary is None:
        dictionary = saved_category_dictionary(t)
    coded = apply_dictionary(applicants(t).select(KEY, *CATEGORY_COLUMNS), dictionary, CATEGORY_COLUMNS)
    return coded.select(KEY, *CATEGORY_COLUMNS)


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def label_encode_application(t: CreditTables) -> DataFrame:
    """Every string column coded by a dictionary fitted on train applicants and applied to test.

    Test values that no training applicant has get NULL; ``label_encode_report`` lists them.
    """
    cols = string_columns(t.application_train)
    train, test, _ = label_encode(t.application_train, t.application_test, cols)
    return train.select(KEY, F.lit("train").alias("split"), *cols).unionByName(
        test.select(KEY, F.lit("test").alias("split"), *cols)
    )


def label_encode_report(t: CreditTables) -> DataFrame:
    """(column_name, value, rows): test values that no training applicant has, with the number of applicants concerned."""
    cols = string_columns(t.application_train)
    dictionary = fit_ordinal_dictionary(t.application_train.fillna("nan", subset=cols), cols)
    return unseen_values(t.application_test, dictionary, cols)


def application_folds(t: CreditTables, n_folds: int = N_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """(SK_ID_CURR, TARGET, fold) for labelled applicants."""
    return stratified_folds(t.application_train.select(KEY, LABEL), KEY, LABEL, n_folds, seed).select(
        KEY, LABEL, "fold"
    )


def application_holdout(t: CreditTables, share: float = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED) -> DataFrame:
    """(SK_ID_CURR, split) with split 'fit' or 'holdout'."""
    return holdout_split(t.application_train.select(KEY), KEY, share, seed).select(KEY, "split")


def ext_source_auc(t: CreditTables) -> DataFrame:
    """Exact ROC AUC of each external score against default."""
    return exact_auc_of_columns(t.application_train, EXT_SOURCES, LABEL).select("feature", "n_rows", "n_positive", "auc")


def binned_roc_auc(t: CreditTables) -> DataFrame:
    """ROC AUC of each external score from at most 1,000 quantile thresholds."""
    return binned_auc_of_columns(t.application_train, EXT_SOURCES, LABEL, 1000).select(
        "feature", "n_rows", "n_positive", "auc"
    )


def category_default_rates(t: CreditTables) -> DataFrame:
    """Default rate of each value of the eight category columns."""
    return category_target_rates(t.application_train, CATEGORY_COLUMNS, LABEL)


def oof_category_target_encoding(t: CreditTables) -> DataFrame:
    """Each category replaced by its out-of-fold default rate; test rows use all labelled rows."""
    folds = application_folds(t).select(KEY, "fold")
    rows = (
        t.application_train.select(KEY, LABEL, *CATEGORY_COLUMNS, F.lit("train").alias("split"))
        .join(folds, KEY, "left")
        .unionByName(
            t.application_test.select(
                KEY,
                F.lit(None).cast("int").alias(LABEL),
                *CATEGORY_COLUMNS,
                F.lit("test").alias("split"),
                F.lit(None).cast("int").alias("fold"),
            )
        )
    )
    out = oof_target_encode(rows, KEY, CATEGORY_COLUMNS, LABEL, "fold")
    return out.select(KEY, "split", "fold", *[f"{c}_te" for c in CATEGORY_COLUMNS])


def _query(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(load_credit_tables(spark, base_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


category_dictionary_query = _query(category_dictionary)
applicant_categories_query = _query(applicant_categories)


def label_encode_application_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """String columns coded by the training applicants' values; test values that those lack are logged with their columns."""
    t = load_credit_tables(spark, base_dir)
    for row in label_encode_report(t).orderBy("column_name", "value").limit(MOST_LOGGED).collect():
        log.warning("%s has the value %r in %d test rows and in no training row", *row)
    return label_encode_application(t)


stratified_folds_query = _query(application_folds)
holdout_split_query = _query(application_holdout)
ext_source_auc_query = _query(ext_source_auc)
binned_roc_auc_query = _query(binned_roc_auc)
category_default_rates_query = _query(category_default_rates)
oof_target_encode_query = _query(oof_category_target_encoding)
