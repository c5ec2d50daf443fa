-- Applicants and defaults per value of each category column, NULL a value of its own.
WITH long AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, TARGET FROM application_train
  UNION ALL SELECT 'NAME_TYPE_SUITE', NAME_TYPE_SUITE, TARGET FROM application_train
  UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE, TARGET FROM application_train
  UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE, TARGET FROM application_train
  UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE, TARGET FROM application_train
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE, TARGET FROM application_train
  UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS, TARGET FROM application_train
  UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE, TARGET FROM application_train
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_applicants, CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n_defaults,
       (count(*) FILTER (WHERE TARGET = 1))::DOUBLE / count(*) AS default_rate
FROM long GROUP BY column_name, value
