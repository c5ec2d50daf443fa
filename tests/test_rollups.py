"""Hand-computed cases for the feature blocks' NULL, default and tie rules."""

import math

import pytest

from riskfold.plans import credit_features as cf
from tests.tables import tables


def by_key(df, key="SK_ID_CURR"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def apps():
    return {
        "application_train": [
            {"SK_ID_CURR": 1, "TARGET": 0, "AMT_INCOME_TOTAL": 100.0, "AMT_CREDIT": 50.0, "CNT_CHILDREN": 0,
             "CNT_FAM_MEMBERS": 0.0, "AMT_ANNUITY": 0.0},
            {"SK_ID_CURR": 2, "TARGET": 1, "AMT_INCOME_TOTAL": 10.0, "AMT_CREDIT": 20.0, "CNT_CHILDREN": 1,
             "CNT_FAM_MEMBERS": 3.0, "AMT_ANNUITY": 4.0},
        ],
        "application_test": [{"SK_ID_CURR": 3, "AMT_INCOME_TOTAL": 5.0, "AMT_CREDIT": 5.0}],
    }


def test_affordability_zero_divisors(spark, apps):
    got = by_key(cf.affordability_ratios(tables(spark, **apps)))
    assert got[1]["income_per_child"] == pytest.approx(10_000_000.0)
    assert got[1]["income_per_person"] is None and got[1]["income_per_adult"] is None
    assert got[1]["credit_annuity_ratio"] is None
    assert got[2]["income_per_adult"] == pytest.approx(5.0)
    assert len(got) == 3


def test_latest_loan_status_tie_rules(spark):
    rows = [
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -2, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "NAME_CONTRACT_STATUS": "Completed"},
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "NAME_CONTRACT_STATUS": "Signed"},
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": None, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_PREV": 11, "SK_ID_CURR": 2, "MONTHS_BALANCE": -5, "NAME_CONTRACT_STATUS": None},
        {"SK_ID_PREV": 11, "SK_ID_CURR": 2, "MONTHS_BALANCE": -5, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_PREV": 11, "SK_ID_CURR": 2, "MONTHS_BALANCE": -5, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_PREV": 12, "SK_ID_CURR": 2, "MONTHS_BALANCE": None, "NAME_CONTRACT_STATUS": "Active"},
    ]
    t = tables(spark, pos_cash_balance=rows)
    latest = {r["SK_ID_PREV"]: r for r in cf.latest_loan_status(t.pos_cash_balance).collect()}
    assert set(latest) == {10, 11}
    assert latest[10]["NAME_CONTRACT_STATUS"] == "Completed" and latest[10]["MONTHS_BALANCE"] == -1
    assert latest[11]["NAME_CONTRACT_STATUS"] == "Active"


def test_loan_current_status_counts_and_nulls(spark, apps):
    rows = [
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -2, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "NAME_CONTRACT_STATUS": "Completed"},
        {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "NAME_CONTRACT_STATUS": "Signed"},
        {"SK_ID_PREV": 12, "SK_ID_CURR": 2, "MONTHS_BALANCE": None, "NAME_CONTRACT_STATUS": "Active"},
    ]
    got = by_key(cf.loan_current_status(tables(spark, pos_cash_balance=rows, **apps)))
    assert got[1]["pos_cash_NAME_CONTRACT_STATUS_Active"] == 0
    assert got[1]["pos_cash_NAME_CONTRACT_STATUS_Completed"] == 1
    assert got[2]["pos_cash_NAME_CONTRACT_STATUS_Active"] is None
    assert got[3]["pos_cash_NAME_CONTRACT_STATUS_Completed"] is None


def test_repayment_three_kinds_of_empty(spark, apps):
    rows = [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 100.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 80.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 60.0},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 2, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": None},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 2, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": None},
    ]
    got = by_key(cf.repayment_behaviour(tables(spark, installments_payments=rows, **apps)))
    one = got[1]
    assert (one["DIFF_EXPECTED_PMT_sum"], one["DIFF_EXPECTED_PMT_mean"], one["DIFF_EXPECTED_PMT_max"]) == (60.0, 20.0, 40.0)
    assert one["DIFF_EXPECTED_PMT_min"] == 0.0 and one["DIFF_EXPECTED_PMT_std"] == pytest.approx(20.0)
    assert one["DIFF_EXPECTED_PMT_count"] == 3
    two = got[2]
    assert two["DIFF_EXPECTED_PMT_sum"] == 0.0 and two["DIFF_EXPECTED_PMT_count"] == 0
    assert two["DIFF_EXPECTED_PMT_mean"] is None and two["DIFF_EXPECTED_PMT_std"] is None
    assert all(v is None for k, v in got[3].items() if k != "SK_ID_CURR")


def test_sales_channel_size_example(spark, apps):
    prev = [
        {"SK_ID_PREV": i, "SK_ID_CURR": 1, "CHANNEL_TYPE": v}
        for i, v in enumerate(["x", "x", "y"])
    ] + [{"SK_ID_PREV": 10, "SK_ID_CURR": 2, "CHANNEL_TYPE": "x"}, {"SK_ID_PREV": 11, "SK_ID_CURR": 2, "CHANNEL_TYPE": None}]
    got = by_key(cf.sales_channel_size(tables(spark, previous_application=prev, **apps)))
    assert got[1]["p_avg_channel_size"] == pytest.approx(7 / 3)
    assert got[2]["p_avg_channel_size"] == pytest.approx(3.0)
    assert got[3]["p_avg_channel_size"] is None


def test_card_usage_counts_each_row_once(spark, apps):
    rows = [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "AMT_DRAWINGS_ATM_CURRENT": 100.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -2, "AMT_DRAWINGS_ATM_CURRENT": 200.0},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 1, "MONTHS_BALANCE": -9, "AMT_DRAWINGS_ATM_CURRENT": 300.0},
    ]
    t = tables(spark, credit_card_balance=rows, **apps)
    got = by_key(cf.card_usage(t))
    assert got[1]["cb_nb_of_credit_cards"] == 2
    assert got[1]["cb_avg_atm_withdrawal_amount"] == pytest.approx(200.0)
    assert got[1]["cb_sum_atm_withdrawal_amount"] == pytest.approx(600.0)
    assert got[2]["cb_nb_of_credit_cards"] == 0 and got[2]["cb_sum_atm_withdrawal_amount"] is None
    recent = by_key(cf.recent_card_usage(t))
    assert recent[1]["cb_nb_of_credit_cards"] == 1
    assert recent[1]["cb_sum_atm_withdrawal_amount"] == pytest.approx(300.0)


def test_prior_timing_keeps_null_types(spark, apps):
    prev = [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NAME_CONTRACT_TYPE": "Revolving loans", "DAYS_FIRST_DUE": -1000.0},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 1, "NAME_CONTRACT_TYPE": None, "DAYS_FIRST_DUE": -730.5},
    ]
    got = by_key(cf.prior_application_timing(tables(spark, previous_application=prev, **apps)))
    assert got[1]["p_avg_years_first_due"] == pytest.approx(2.0)
    assert got[1]["p_count_revolving_loans"] == 1
    assert got[2]["p_count_revolving_loans"] == 0 and got[2]["p_avg_years_decision"] is None


def test_bureau_defaults_and_currency_pin(spark, apps):
    rows = [
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 5, "DAYS_CREDIT": -10, "CREDIT_CURRENCY": "currency_2", "CREDIT_TYPE": "a",
         "CNT_CREDIT_PROLONG": 1, "CREDIT_ACTIVE": "Active", "AMT_CREDIT_SUM": 10.0},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 6, "DAYS_CREDIT": -10, "CREDIT_CURRENCY": "currency_4", "CREDIT_TYPE": "a",
         "CNT_CREDIT_PROLONG": 0, "CREDIT_ACTIVE": None},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 7, "DAYS_CREDIT": -400, "CREDIT_CURRENCY": "currency_1", "CREDIT_TYPE": "b",
         "CNT_CREDIT_PROLONG": 2, "CREDIT_ACTIVE": "Closed"},
    ]
    got = by_key(cf.bureau_exposure(tables(spark, bureau=rows, **apps)))
    assert got[1]["b_currency"] == 3  # greatest (DAYS_CREDIT, SK_ID_BUREAU) is bureau 6
    assert got[1]["b_active_applications_ratio"] == pytest.approx(1 / 3)
    assert got[1]["b_first_credit_years_ago"] == pytest.approx(400 / 365.25)
    assert got[1]["b_nb_distinct_credit_type"] == 2 and got[1]["b_credit_days_extension"] == 3
    assert got[1]["b_current_debt"] == 0.0
    assert got[2]["b_currency"] == 3 and got[2]["b_first_credit_years_ago"] == 99.0
    assert got[2]["b_existing_credit_close_date"] == -99.0 and got[2]["b_total_prev_applications"] == 0


def test_one_row_per_applicant_under_repartition(spark, sf001):
    from riskfold.sources.tables import load_credit_tables
    from tests.frames import assert_same_rows

    t = load_credit_tables(spark, sf001)
    a = cf.loan_balance_stats(t)
    shuffled = type(t)(**{k: v.repartition(7) for k, v in t.as_dict().items()})
    b = cf.loan_balance_stats(shuffled)
    n_applicants = t.application_train.count() + t.application_test.count()
    assert a.count() == a.select("SK_ID_CURR").distinct().count() == n_applicants
    assert_same_rows(a.toPandas(), b.toPandas(), rel=1e-9, abs_tol=1e-9)
