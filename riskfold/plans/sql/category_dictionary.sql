-- Every distinct value of the eight category columns over both tables, coded by binary order, NULL first.
WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test),
long AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value FROM app
  UNION ALL SELECT 'NAME_TYPE_SUITE', NAME_TYPE_SUITE FROM app
  UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM app
  UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM app
  UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM app
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM app
  UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM app
  UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM app
),
dict AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM long)
)
SELECT column_name, value, code FROM dict
