"""Declared schemas of the seven raw credit tables.

Keys are 64-bit integers; day and month columns are offsets from each
applicant's application date (negative is before it). Schemas are declared,
never inferred, so a file that drifts is rejected instead of silently
re-typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _I, _S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_APPLICATION_FIELDS = [
    ("SK_ID_CURR", _L), ("TARGET", _I), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S), ("CNT_CHILDREN", _L), ("AMT_INCOME_TOTAL", _D),
    ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S),
    ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S),
    ("NAME_HOUSING_TYPE", _S), ("REGION_POPULATION_RELATIVE", _D), ("DAYS_BIRTH", _L),
    ("DAYS_EMPLOYED", _L), ("DAYS_REGISTRATION", _L), ("DAYS_ID_PUBLISH", _L), ("OWN_CAR_AGE", _D),
    ("FLAG_MOBIL", _I), ("FLAG_WORK_PHONE", _I), ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D),
    ("REGION_RATING_CLIENT_W_CITY", _I), ("WEEKDAY_APPR_PROCESS_START", _S),
    ("HOUR_APPR_PROCESS_START", _I), ("REG_CITY_NOT_LIVE_CITY", _I), ("ORGANIZATION_TYPE", _S),
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D), ("APARTMENTS_AVG", _D),
    ("YEARS_BEGINEXPLUATATION_MODE", _D), ("YEARS_BUILD_AVG", _D), ("COMMONAREA_AVG", _D),
    ("FLOORSMAX_AVG", _D), ("FLOORSMIN_AVG", _D), ("BASEMENTAREA_MODE", _D), ("LANDAREA_MODE", _D),
    ("LIVINGAREA_MODE", _D), ("NONLIVINGAREA_MEDI", _D), ("TOTALAREA_MODE", _D),
    ("OBS_30_CNT_SOCIAL_CIRCLE", _D), ("DEF_30_CNT_SOCIAL_CIRCLE", _D),
    ("OBS_60_CNT_SOCIAL_CIRCLE", _D), ("DEF_60_CNT_SOCIAL_CIRCLE", _D),
    ("DAYS_LAST_PHONE_CHANGE", _L), ("FLAG_DOCUMENT_3", _I), ("AMT_REQ_CREDIT_BUREAU_MON", _D),
    ("AMT_REQ_CREDIT_BUREAU_QRT", _D), ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
]

APPLICATION_TRAIN = _struct(*_APPLICATION_FIELDS)
APPLICATION_TEST = _struct(*[f for f in _APPLICATION_FIELDS if f[0] != "TARGET"])

BUREAU = _struct(
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
    ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _L),
    ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("CREDIT_TYPE", _S),
    ("DAYS_CREDIT_UPDATE", _L),
)

PREVIOUS_APPLICATION = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("AMT_ANNUITY", _D),
    ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D),
    ("NAME_CONTRACT_STATUS", _S), ("DAYS_DECISION", _L), ("CNT_PAYMENT", _D),
    ("DAYS_FIRST_DUE", _D), ("DAYS_LAST_DUE_1ST_VERSION", _D), ("HOUR_APPR_PROCESS_START", _I),
    ("SELLERPLACE_AREA", _L), ("CHANNEL_TYPE", _S), ("NAME_YIELD_GROUP", _S),
)

POS_CASH_BALANCE = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L), ("CNT_INSTALMENT", _D),
    ("CNT_INSTALMENT_FUTURE", _D), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L), ("SK_DPD_DEF", _L),
)

CREDIT_CARD_BALANCE = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L), ("AMT_BALANCE", _D),
    ("AMT_CREDIT_LIMIT_ACTUAL", _D), ("AMT_DRAWINGS_ATM_CURRENT", _D), ("AMT_DRAWINGS_CURRENT", _D),
    ("AMT_DRAWINGS_OTHER_CURRENT", _D), ("AMT_DRAWINGS_POS_CURRENT", _D),
    ("AMT_PAYMENT_CURRENT", _D), ("CNT_DRAWINGS_ATM_CURRENT", _D), ("CNT_DRAWINGS_CURRENT", _L),
    ("CNT_DRAWINGS_POS_CURRENT", _D), ("CNT_INSTALMENT_MATURE_CUM", _D),
    ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L), ("SK_DPD_DEF", _L),
)

INSTALLMENTS_PAYMENTS = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_VERSION", _D),
    ("NUM_INSTALMENT_NUMBER", _L), ("DAYS_INSTALMENT", _D), ("DAYS_ENTRY_PAYMENT", _D),
    ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D),
)

# Table name -> declared schema, in the order the tables are usually loaded.
CREDIT_SCHEMAS: dict[str, T.StructType] = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
}

CREDIT_TABLES = tuple(CREDIT_SCHEMAS)
