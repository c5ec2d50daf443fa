-- Employment tenure and its ratios with DAYS_EMPLOYED = 365243 read as missing.
WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test), y AS (
  SELECT SK_ID_CURR, OWN_CAR_AGE,
         -CAST(DAYS_BIRTH AS DOUBLE) / 365.25::DOUBLE AS years_birth,
         -CAST(NULLIF(DAYS_EMPLOYED, 365243) AS DOUBLE) / 365.25::DOUBLE AS years_employed,
         -CAST(NULLIF(DAYS_LAST_PHONE_CHANGE, 0) AS DOUBLE) / 365.25::DOUBLE AS years_last_phone_change
  FROM app)
SELECT SK_ID_CURR, years_employed,
       OWN_CAR_AGE / NULLIF(years_employed, 0) AS car_age_employment_ratio,
       years_employed / NULLIF(years_birth, 0) AS employment_birth_ratio,
       years_last_phone_change / NULLIF(years_employed, 0) AS phone_age_employment_ratio
FROM y
