-- The applicant spine with each applicant's count of overdue outside credits and longest overdue days.
WITH spine AS (
  SELECT SK_ID_CURR, 'train' AS split, CAST(TARGET AS INTEGER) AS TARGET FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test', CAST(NULL AS INTEGER) FROM application_test
),
b AS (
  SELECT SK_ID_CURR, CAST(count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS b_n_overdue_credits,
         max(CREDIT_DAY_OVERDUE) AS b_max_days_overdue
  FROM bureau GROUP BY SK_ID_CURR
)
SELECT s.SK_ID_CURR, s.split, s.TARGET, b.b_n_overdue_credits, b.b_max_days_overdue
FROM spine s LEFT JOIN b ON b.SK_ID_CURR = s.SK_ID_CURR
