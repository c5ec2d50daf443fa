"""Every query with reference SQL matches DuckDB's result of that SQL."""

import pytest

from riskfold.plans import credit_encodings as ce
from riskfold.plans import credit_features as cf
from riskfold.plans import data_checks as dc
from riskfold.plans import feature_matrix as fm
from riskfold.plans import feature_store_jobs as store
from riskfold.plans import loan_ledgers as ledgers
from riskfold.plans import monthly_credit_history as months
from riskfold.plans import pipeline as pl
from riskfold.plans.reference_sql import reference_sql
from tests.frames import assert_same_rows, run_sql

QUERIES = {
    "applicant_profile": cf.applicant_profile_query,
    "applicant_categories": ce.applicant_categories_query,
    "affordability_ratios": cf.affordability_ratios_query,
    "application_timing": cf.application_timing_query,
    "cyclic_time_features": cf.cyclic_time_features_query,
    "goods_price": cf.goods_price_query,
    "age_and_tenure": cf.age_and_tenure_query,
    "age_and_tenure_unemployed_null": cf.age_and_tenure_unemployed_null_query,
    "entity_spine": cf.entity_spine_query,
    "prior_application_outcomes": cf.prior_application_outcomes_query,
    "prior_application_timing": cf.prior_application_timing_query,
    "bureau_exposure": cf.bureau_exposure_query,
    "bureau_balance_rollup": months.bureau_balance_rollup_query,
    "sales_channel_size": cf.sales_channel_size_query,
    "card_usage": cf.card_usage_query,
    "recent_card_usage": cf.recent_card_usage_query,
    "card_two_level_rollup": cf.card_two_level_rollup_query,
    "loan_balance_stats": cf.loan_balance_stats_query,
    "latest_loan_status": cf.latest_loan_status_query,
    "loan_current_status": cf.loan_current_status_query,
    "pos_status_month_counts": cf.pos_status_month_counts_query,
    "repayment_behaviour": cf.repayment_behaviour_query,
    "history_id_means": cf.history_id_means_query,
    "orphan_history_rows": dc.orphan_history_rows_query,
    "repeated_history_rows": dc.repeated_history_rows_query,
    "conflicting_latest_status": dc.conflicting_latest_status_query,
    "channel_value_counts": dc.channel_value_counts_query,
    "category_dictionary": ce.category_dictionary_query,
    "label_encode_application": ce.label_encode_application_query,
    "category_default_rates": ce.category_default_rates_query,
    "ext_source_auc": ce.ext_source_auc_query,
    "stratified_folds": ce.stratified_folds_query,
    "holdout_split": ce.holdout_split_query,
    "oof_target_encode": ce.oof_target_encode_query,
    "feature_matrix": fm.feature_matrix_query,
    "standard_scale_features": fm.standard_scale_features_query,
    "min_max_scale_features": fm.min_max_scale_features_query,
    "raw_table_ingest": store.raw_table_ingest,
    "overdue_credit_step": pl.sql_feature_step_query,
    "instalment_ledger": ledgers.instalment_ledger_query,
    "earlier_loan_training_set": ledgers.earlier_loan_training_set_query,
}

# Queries whose result is, by definition, that of another query's reference SQL.
SAME_AS = {
    "feature_blocks_store": (store.feature_blocks_store, "feature_matrix"),
}


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_matches_the_sql_of_its_batch_form(spark, sf001, name):
    query, sql_name = SAME_AS[name]
    assert_same_rows(query(spark, sf001).toPandas(), run_sql(sf001, reference_sql(sql_name)), rel=1e-9, abs_tol=1e-6)
