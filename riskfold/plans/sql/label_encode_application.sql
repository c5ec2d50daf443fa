-- String columns coded by positions among distinct train values (NULL read as 'nan'), applied to test.
WITH long AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, coalesce(NAME_CONTRACT_TYPE, 'nan') AS value FROM application_train
  UNION ALL SELECT 'CODE_GENDER', coalesce(CODE_GENDER, 'nan') FROM application_train
  UNION ALL SELECT 'FLAG_OWN_CAR', coalesce(FLAG_OWN_CAR, 'nan') FROM application_train
  UNION ALL SELECT 'FLAG_OWN_REALTY', coalesce(FLAG_OWN_REALTY, 'nan') FROM application_train
  UNION ALL SELECT 'NAME_TYPE_SUITE', coalesce(NAME_TYPE_SUITE, 'nan') FROM application_train
  UNION ALL SELECT 'NAME_INCOME_TYPE', coalesce(NAME_INCOME_TYPE, 'nan') FROM application_train
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', coalesce(NAME_EDUCATION_TYPE, 'nan') FROM application_train
  UNION ALL SELECT 'NAME_FAMILY_STATUS', coalesce(NAME_FAMILY_STATUS, 'nan') FROM application_train
  UNION ALL SELECT 'NAME_HOUSING_TYPE', coalesce(NAME_HOUSING_TYPE, 'nan') FROM application_train
  UNION ALL SELECT 'OCCUPATION_TYPE', coalesce(OCCUPATION_TYPE, 'nan') FROM application_train
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START', coalesce(WEEKDAY_APPR_PROCESS_START, 'nan') FROM application_train
  UNION ALL SELECT 'ORGANIZATION_TYPE', coalesce(ORGANIZATION_TYPE, 'nan') FROM application_train
), dict AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT column_name, value FROM long)),
app AS (SELECT *, 'train' AS split FROM application_train UNION ALL BY NAME SELECT *, 'test' AS split FROM application_test)
SELECT a.SK_ID_CURR, a.split, d_NAME_CONTRACT_TYPE.code AS NAME_CONTRACT_TYPE, d_CODE_GENDER.code AS CODE_GENDER, d_FLAG_OWN_CAR.code AS FLAG_OWN_CAR, d_FLAG_OWN_REALTY.code AS FLAG_OWN_REALTY, d_NAME_TYPE_SUITE.code AS NAME_TYPE_SUITE, d_NAME_INCOME_TYPE.code AS NAME_INCOME_TYPE, d_NAME_EDUCATION_TYPE.code AS NAME_EDUCATION_TYPE, d_NAME_FAMILY_STATUS.code AS NAME_FAMILY_STATUS, d_NAME_HOUSING_TYPE.code AS NAME_HOUSING_TYPE, d_OCCUPATION_TYPE.code AS OCCUPATION_TYPE, d_WEEKDAY_APPR_PROCESS_START.code AS WEEKDAY_APPR_PROCESS_START, d_ORGANIZATION_TYPE.code AS ORGANIZATION_TYPE
FROM app a
LEFT JOIN dict d_NAME_CONTRACT_TYPE ON d_NAME_CONTRACT_TYPE.column_name = 'NAME_CONTRACT_TYPE' AND d_NAME_CONTRACT_TYPE.value = coalesce(a.NAME_CONTRACT_TYPE, 'nan')
LEFT JOIN dict d_CODE_GENDER ON d_CODE_GENDER.column_name = 'CODE_GENDER' AND d_CODE_GENDER.value = coalesce(a.CODE_GENDER, 'nan')
LEFT JOIN dict d_FLAG_OWN_CAR ON d_FLAG_OWN_CAR.column_name = 'FLAG_OWN_CAR' AND d_FLAG_OWN_CAR.value = coalesce(a.FLAG_OWN_CAR, 'nan')
LEFT JOIN dict d_FLAG_OWN_REALTY ON d_FLAG_OWN_REALTY.column_name = 'FLAG_OWN_REALTY' AND d_FLAG_OWN_REALTY.value = coalesce(a.FLAG_OWN_REALTY, 'nan')
LEFT JOIN dict d_NAME_TYPE_SUITE ON d_NAME_TYPE_SUITE.column_name = 'NAME_TYPE_SUITE' AND d_NAME_TYPE_SUITE.value = coalesce(a.NAME_TYPE_SUITE, 'nan')
LEFT JOIN dict d_NAME_INCOME_TYPE ON d_NAME_INCOME_TYPE.column_name = 'NAME_INCOME_TYPE' AND d_NAME_INCOME_TYPE.value = coalesce(a.NAME_INCOME_TYPE, 'nan')
LEFT JOIN dict d_NAME_EDUCATION_TYPE ON d_NAME_EDUCATION_TYPE.column_name = 'NAME_EDUCATION_TYPE' AND d_NAME_EDUCATION_TYPE.value = coalesce(a.NAME_EDUCATION_TYPE, 'nan')
LEFT JOIN dict d_NAME_FAMILY_STATUS ON d_NAME_FAMILY_STATUS.column_name = 'NAME_FAMILY_STATUS' AND d_NAME_FAMILY_STATUS.value = coalesce(a.NAME_FAMILY_STATUS, 'nan')
LEFT JOIN dict d_NAME_HOUSING_TYPE ON d_NAME_HOUSING_TYPE.column_name = 'NAME_HOUSING_TYPE' AND d_NAME_HOUSING_TYPE.value = coalesce(a.NAME_HOUSING_TYPE, 'nan')
LEFT JOIN dict d_OCCUPATION_TYPE ON d_OCCUPATION_TYPE.column_name = 'OCCUPATION_TYPE' AND d_OCCUPATION_TYPE.value = coalesce(a.OCCUPATION_TYPE, 'nan')
LEFT JOIN dict d_WEEKDAY_APPR_PROCESS_START ON d_WEEKDAY_APPR_PROCESS_START.column_name = 'WEEKDAY_APPR_PROCESS_START' AND d_WEEKDAY_APPR_PROCESS_START.value = coalesce(a.WEEKDAY_APPR_PROCESS_START, 'nan')
LEFT JOIN dict d_ORGANIZATION_TYPE ON d_ORGANIZATION_TYPE.column_name = 'ORGANIZATION_TYPE' AND d_ORGANIZATION_TYPE.value = coalesce(a.ORGANIZATION_TYPE, 'nan')
