"""Instalment ledgers and earlier decisions on rows worked out by hand."""

from riskfold.plans.loan_ledgers import earlier_loan_training_set, instalment_ledger
from tests.tables import frame, tables


def payment(number, due_day, due, day, paid, loan=10):
    return {
        "SK_ID_CURR": 1, "SK_ID_PREV": loan, "NUM_INSTALMENT_VERSION": 1.0, "NUM_INSTALMENT_NUMBER": number,
        "DAYS_INSTALMENT": due_day, "AMT_INSTALMENT": due, "DAYS_ENTRY_PAYMENT": day, "AMT_PAYMENT": paid,
    }


def ledger(spark, *rows):
    return {r["NUM_INSTALMENT_NUMBER"]: tuple(r)[4:] for r in instalment_ledger(frame(spark, "installments_payments", rows)).collect()}


def test_part_payments_settle_an_instalment(spark):
    rows = [
        payment(1, -30.0, 100.0, -35.0, 60.0), payment(1, -30.0, 100.0, -28.0, 40.0),
        payment(2, -20.0, 50.0, -21.0, 20.0), payment(2, -20.0, 50.0, -21.0, 20.0),
        payment(3, -10.0, 70.0, None, None), payment(3, -9.0, 60.0, None, 70.0),
        payment(4, -5.0, 30.0, -6.0, 45.0), payment(5, None, None, -6.0, 45.0),
    ]
    found = ledger(spark, *rows)
    assert found[1] == (-30.0, 100.0, 2, 100.0, -28.0, 2.0, 0.0)
    assert found[2] == (-20.0, 50.0, 1, 20.0, None, None, 30.0)
    assert found[3] == (-9.0, 70.0, 0, 0.0, None, None, 70.0)
    assert found[4] == (-5.0, 30.0, 1, 45.0, -6.0, -1.0, 0.0)
    assert found[5] == (None, None, 1, 45.0, None, None, None)
    split = ledger(spark, payment(1, -30.0, 100.0, -35.0, 60.0), payment(1, -30.0, 100.0, -28.0, 15.0), payment(1, -30.0, 100.0, -28.0, 25.0))
    assert split[1] == (-30.0, 100.0, 3, 100.0, -28.0, 2.0, 0.0)
    assert ledger(spark) == {}


def test_history_from_the_decision_day_on_changes_nothing(spark):
    loan = lambda i, day, status: {"SK_ID_PREV": i, "SK_ID_CURR": 1, "DAYS_DECISION": day, "NAME_CONTRACT_STATUS": status}
    given = {
        "previous_application": [loan(10, -100, "Refused"), loan(11, -50, "Approved"), loan(12, -50, "Refused"), loan(13, -10, "Approved")],
        "bureau": [{"SK_ID_CURR": 1, "DAYS_CREDIT": -60, "AMT_CREDIT_SUM": 5.0}, {"SK_ID_CURR": 2, "DAYS_CREDIT": -60, "AMT_CREDIT_SUM": 9.0}],
        "installments_payments": [payment(1, -70.0, 10.0, -65.0, 8.0), payment(2, -70.0, 10.0, None, None)],
        "pos_cash_balance": [{"SK_ID_PREV": 11, "SK_ID_CURR": 7, "SK_DPD_DEF": 3}],
        "credit_card_balance": [{"SK_ID_PREV": 11, "SK_ID_CURR": 1, "SK_DPD_DEF": 4}],
    }
    found = lambda given: {r[0]: tuple(r)[3:] for r in earlier_loan_training_set(tables(spark, **given)).collect()}
    before = found(given)
    assert before[10] == (0, 0, 0, 0.0, 0, None, None, None, None)
    assert before[11] == (1, 1, 1, 5.0, 1, 5.0, 5.0, 2.0, 4)
    assert before[12] == (1, 1, 1, 5.0, 1, 5.0, 5.0, 2.0, None)
    assert before[13] == (3, 2, 1, 5.0, 1, 5.0, 5.0, 2.0, None)
    given["bureau"].append({"SK_ID_CURR": 1, "DAYS_CREDIT": -50, "AMT_CREDIT_SUM": 7.0})
    given["installments_payments"].append(payment(3, -70.0, 10.0, -50.0, 1.0))
    after = found(given)
    assert all(after[i] == before[i] for i in (10, 11, 12)) and after[13][2] == 2
