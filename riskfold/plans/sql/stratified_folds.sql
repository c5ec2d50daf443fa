-- Seven folds: each label's applicants ranked by md5('1337:key') and dealt round-robin.
WITH folds AS (
  SELECT SK_ID_CURR, TARGET,
         CAST((row_number() OVER (PARTITION BY TARGET ORDER BY md5('1337:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) - 1) % 7 AS INTEGER) AS fold
  FROM application_train
)
SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET, fold FROM folds
