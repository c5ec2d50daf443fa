-- Each loan's latest snapshot: greatest month, then status ascending with NULL last.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF,
           row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC, NAME_CONTRACT_STATUS ASC NULLS LAST,
                              SK_ID_CURR ASC NULLS LAST, CNT_INSTALMENT ASC NULLS LAST, CNT_INSTALMENT_FUTURE ASC NULLS LAST,
                              SK_DPD ASC NULLS LAST, SK_DPD_DEF ASC NULLS LAST) AS rn
    FROM pos_cash_balance WHERE MONTHS_BALANCE IS NOT NULL) WHERE rn = 1
)
SELECT * FROM latest
