-- Out-of-fold default rate per category value; test rows use every labelled applicant.
WITH folds AS (
  SELECT SK_ID_CURR, TARGET,
         CAST((row_number() OVER (PARTITION BY TARGET ORDER BY md5('1337:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) - 1) % 7 AS INTEGER) AS fold
  FROM application_train
),
tr AS (SELECT t.*, f.fold FROM application_train t JOIN folds f ON f.SK_ID_CURR = t.SK_ID_CURR),
r AS (SELECT SK_ID_CURR, 'train' AS split, fold, NAME_CONTRACT_TYPE, NAME_TYPE_SUITE, OCCUPATION_TYPE, ORGANIZATION_TYPE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE FROM tr
      UNION ALL SELECT SK_ID_CURR, 'test', CAST(NULL AS INTEGER), NAME_CONTRACT_TYPE, NAME_TYPE_SUITE, OCCUPATION_TYPE, ORGANIZATION_TYPE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE FROM application_test)
SELECT r.SK_ID_CURR, r.split, r.fold
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM r.NAME_CONTRACT_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_CONTRACT_TYPE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_TYPE_SUITE IS NOT DISTINCT FROM r.NAME_TYPE_SUITE AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_TYPE_SUITE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.OCCUPATION_TYPE IS NOT DISTINCT FROM r.OCCUPATION_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS OCCUPATION_TYPE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.ORGANIZATION_TYPE IS NOT DISTINCT FROM r.ORGANIZATION_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS ORGANIZATION_TYPE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_INCOME_TYPE IS NOT DISTINCT FROM r.NAME_INCOME_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_INCOME_TYPE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_EDUCATION_TYPE IS NOT DISTINCT FROM r.NAME_EDUCATION_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_EDUCATION_TYPE_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_FAMILY_STATUS IS NOT DISTINCT FROM r.NAME_FAMILY_STATUS AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_FAMILY_STATUS_te
  , (SELECT avg(x.TARGET::DOUBLE) FROM tr x WHERE x.NAME_HOUSING_TYPE IS NOT DISTINCT FROM r.NAME_HOUSING_TYPE AND (r.split = 'test' OR x.fold <> r.fold)) AS NAME_HOUSING_TYPE_te
FROM r
