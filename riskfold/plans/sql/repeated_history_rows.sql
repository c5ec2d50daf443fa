-- Rows, distinct rows and repeated rows of each table.
SELECT 'application_train' AS table_name, CAST((SELECT count(*) FROM application_train) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM application_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'application_test' AS table_name, CAST((SELECT count(*) FROM application_test) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM application_test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'bureau' AS table_name, CAST((SELECT count(*) FROM bureau) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'previous_application' AS table_name, CAST((SELECT count(*) FROM previous_application) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'pos_cash_balance' AS table_name, CAST((SELECT count(*) FROM pos_cash_balance) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'credit_card_balance' AS table_name, CAST((SELECT count(*) FROM credit_card_balance) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS BIGINT) AS n_repeated
UNION ALL
SELECT 'installments_payments' AS table_name, CAST((SELECT count(*) FROM installments_payments) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS BIGINT) AS n_distinct, CAST((SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS BIGINT) AS n_repeated
