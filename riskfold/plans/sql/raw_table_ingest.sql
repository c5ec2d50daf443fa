-- Rows of each raw table, named in lower case.
SELECT 'application_train' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM bureau
UNION ALL
SELECT 'previous_application' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM installments_payments
