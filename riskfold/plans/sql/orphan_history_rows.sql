-- History rows whose key is NULL or unknown to the parent table.
WITH app AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
prev AS (SELECT SK_ID_PREV FROM previous_application)
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS key_column, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM app)) AS BIGINT) AS orphan_rows
FROM bureau
UNION ALL
SELECT 'previous_application', 'SK_ID_CURR', count(*),
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM app))
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance', 'SK_ID_CURR', count(*),
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM app))
FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance', 'SK_ID_PREV', count(*),
       count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prev))
FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance', 'SK_ID_CURR', count(*),
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM app))
FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance', 'SK_ID_PREV', count(*),
       count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prev))
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments', 'SK_ID_CURR', count(*),
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM app))
FROM installments_payments
UNION ALL
SELECT 'installments_payments', 'SK_ID_PREV', count(*),
       count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prev))
FROM installments_payments
