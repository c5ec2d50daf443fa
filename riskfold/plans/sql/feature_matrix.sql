-- The 153 features of the fourteen blocks (each block's own SQL), joined by key and unpivoted.
WITH spine AS (
  SELECT SK_ID_CURR, 'train' AS split, CAST(TARGET AS INTEGER) AS TARGET FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test', CAST(NULL AS INTEGER) FROM application_test
),
wide AS (
  SELECT s.SK_ID_CURR, s.split, s.TARGET,
    CAST(b1.isWoman AS DOUBLE) AS isWoman,
    CAST(b1.FLAG_OWN_REALTY AS DOUBLE) AS FLAG_OWN_REALTY,
    CAST(b1.OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
    CAST(b1.DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
    CAST(b1.OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS OBS_60_CNT_SOCIAL_CIRCLE,
    CAST(b1.DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS DEF_60_CNT_SOCIAL_CIRCLE,
    CAST(b1.REGION_POPULATION_RELATIVE AS DOUBLE) AS REGION_POPULATION_RELATIVE,
    CAST(b1.REGION_RATING_CLIENT_W_CITY AS DOUBLE) AS REGION_RATING_CLIENT_W_CITY,
    CAST(b1.REG_CITY_NOT_LIVE_CITY AS DOUBLE) AS REG_CITY_NOT_LIVE_CITY,
    CAST(b1.CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN,
    CAST(b1.CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS,
    CAST(b1.FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3,
    CAST(b1.FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL,
    CAST(b1.FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE,
    CAST(b1.FLOORSMAX_AVG AS DOUBLE) AS FLOORSMAX_AVG,
    CAST(b1.FLOORSMIN_AVG AS DOUBLE) AS FLOORSMIN_AVG,
    CAST(b1.YEARS_BUILD_AVG AS DOUBLE) AS YEARS_BUILD_AVG,
    CAST(b1.APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG,
    CAST(b1.COMMONAREA_AVG AS DOUBLE) AS COMMONAREA_AVG,
    CAST(b1.LIVINGAREA_MODE AS DOUBLE) AS LIVINGAREA_MODE,
    CAST(b1.YEARS_BEGINEXPLUATATION_MODE AS DOUBLE) AS YEARS_BEGINEXPLUATATION_MODE,
    CAST(b1.LANDAREA_MODE AS DOUBLE) AS LANDAREA_MODE,
    CAST(b1.BASEMENTAREA_MODE AS DOUBLE) AS BASEMENTAREA_MODE,
    CAST(b1.TOTALAREA_MODE AS DOUBLE) AS TOTALAREA_MODE,
    CAST(b1.NONLIVINGAREA_MEDI AS DOUBLE) AS NONLIVINGAREA_MEDI,
    CAST(b1.AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_MON,
    CAST(b1.AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_QRT,
    CAST(b1.AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR,
    CAST(b1.EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1,
    CAST(b1.EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2,
    CAST(b1.EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3,
    CAST(b2.NAME_CONTRACT_TYPE AS DOUBLE) AS NAME_CONTRACT_TYPE,
    CAST(b2.NAME_TYPE_SUITE AS DOUBLE) AS NAME_TYPE_SUITE,
    CAST(b2.OCCUPATION_TYPE AS DOUBLE) AS OCCUPATION_TYPE,
    CAST(b2.ORGANIZATION_TYPE AS DOUBLE) AS ORGANIZATION_TYPE,
    CAST(b2.NAME_INCOME_TYPE AS DOUBLE) AS NAME_INCOME_TYPE,
    CAST(b2.NAME_EDUCATION_TYPE AS DOUBLE) AS NAME_EDUCATION_TYPE,
    CAST(b2.NAME_FAMILY_STATUS AS DOUBLE) AS NAME_FAMILY_STATUS,
    CAST(b2.NAME_HOUSING_TYPE AS DOUBLE) AS NAME_HOUSING_TYPE,
    CAST(b3.AMT_CREDIT AS DOUBLE) AS AMT_CREDIT,
    CAST(b3.AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL,
    CAST(b3.AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY,
    CAST(b3.credit_income_ratio AS DOUBLE) AS credit_income_ratio,
    CAST(b3.annuity_income_ratio AS DOUBLE) AS annuity_income_ratio,
    CAST(b3.credit_annuity_ratio AS DOUBLE) AS credit_annuity_ratio,
    CAST(b3.credit_price_ratio AS DOUBLE) AS credit_price_ratio,
    CAST(b3.income_per_child AS DOUBLE) AS income_per_child,
    CAST(b3.credit_per_child AS DOUBLE) AS credit_per_child,
    CAST(b3.income_per_person AS DOUBLE) AS income_per_person,
    CAST(b3.credit_per_person AS DOUBLE) AS credit_per_person,
    CAST(b3.income_per_adult AS DOUBLE) AS income_per_adult,
    CAST(b3.credit_per_adult AS DOUBLE) AS credit_per_adult,
    CAST(b4.dayOfWeek AS DOUBLE) AS dayOfWeek,
    CAST(b4.HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START,
    CAST(b5.AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE,
    CAST(b6.years_birth AS DOUBLE) AS years_birth,
    CAST(b6.years_employed AS DOUBLE) AS years_employed,
    CAST(b6.years_registration AS DOUBLE) AS years_registration,
    CAST(b6.years_id_publish AS DOUBLE) AS years_id_publish,
    CAST(b6.years_last_phone_change AS DOUBLE) AS years_last_phone_change,
    CAST(b6.OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE,
    CAST(b6.count_adults AS DOUBLE) AS count_adults,
    CAST(b6.car_age_birth_ratio AS DOUBLE) AS car_age_birth_ratio,
    CAST(b6.car_age_employment_ratio AS DOUBLE) AS car_age_employment_ratio,
    CAST(b6.employment_birth_ratio AS DOUBLE) AS employment_birth_ratio,
    CAST(b6.phone_age_birth_ratio AS DOUBLE) AS phone_age_birth_ratio,
    CAST(b6.phone_age_employment_ratio AS DOUBLE) AS phone_age_employment_ratio,
    CAST(b7.p_total_consumer_loans AS DOUBLE) AS p_total_consumer_loans,
    CAST(b7.p_total_cash_loans AS DOUBLE) AS p_total_cash_loans,
    CAST(b7.p_total_application_refused AS DOUBLE) AS p_total_application_refused,
    CAST(b7.p_total_application_canceled AS DOUBLE) AS p_total_application_canceled,
    CAST(b7.p_total_application_approved AS DOUBLE) AS p_total_application_approved,
    CAST(b7.p_avg_application_refused AS DOUBLE) AS p_avg_application_refused,
    CAST(b7.p_avg_application_approved AS DOUBLE) AS p_avg_application_approved,
    CAST(b7.p_avg_application_unused AS DOUBLE) AS p_avg_application_unused,
    CAST(b7.p_ratio_app_approved_total AS DOUBLE) AS p_ratio_app_approved_total,
    CAST(b7.p_avg_diff_asked_offered AS DOUBLE) AS p_avg_diff_asked_offered,
    CAST(b7.p_avg_payment_schedule AS DOUBLE) AS p_avg_payment_schedule,
    CAST(b7.p_avg_annuity AS DOUBLE) AS p_avg_annuity,
    CAST(b7.p_ratio_annuity_p_app AS DOUBLE) AS p_ratio_annuity_p_app,
    CAST(b7.p_avg_down_payment AS DOUBLE) AS p_avg_down_payment,
    CAST(b8.b_total_prev_applications AS DOUBLE) AS b_total_prev_applications,
    CAST(b8.b_current_active_credit AS DOUBLE) AS b_current_active_credit,
    CAST(b8.b_sold_credit AS DOUBLE) AS b_sold_credit,
    CAST(b8.b_bad_debt_credit AS DOUBLE) AS b_bad_debt_credit,
    CAST(b8.b_active_applications_ratio AS DOUBLE) AS b_active_applications_ratio,
    CAST(b8.b_nb_distinct_credit_type AS DOUBLE) AS b_nb_distinct_credit_type,
    CAST(b8.b_total_prev_credit AS DOUBLE) AS b_total_prev_credit,
    CAST(b8.b_active_credit_amount AS DOUBLE) AS b_active_credit_amount,
    CAST(b8.b_current_debt AS DOUBLE) AS b_current_debt,
    CAST(b8.b_current_overdue AS DOUBLE) AS b_current_overdue,
    CAST(b8.b_first_credit_years_ago AS DOUBLE) AS b_first_credit_years_ago,
    CAST(b8.b_last_credit_years_ago AS DOUBLE) AS b_last_credit_years_ago,
    CAST(b8.b_existing_credit_close_date AS DOUBLE) AS b_existing_credit_close_date,
    CAST(b8.b_years_since_no_card_credit AS DOUBLE) AS b_years_since_no_card_credit,
    CAST(b8.b_currency AS DOUBLE) AS b_currency,
    CAST(b8.b_credit_days_extension AS DOUBLE) AS b_credit_days_extension,
    CAST(b9.p_avg_years_decision AS DOUBLE) AS p_avg_years_decision,
    CAST(b9.p_avg_years_first_due AS DOUBLE) AS p_avg_years_first_due,
    CAST(b9.p_avg_years_last_due_1st_version AS DOUBLE) AS p_avg_years_last_due_1st_version,
    CAST(b9.p_avg_hour_start AS DOUBLE) AS p_avg_hour_start,
    CAST(b9.p_count_revolving_loans AS DOUBLE) AS p_count_revolving_loans,
    CAST(b10.p_avg_seller_size AS DOUBLE) AS p_avg_seller_size,
    CAST(b10.p_avg_channel_size AS DOUBLE) AS p_avg_channel_size,
    CAST(b11.cb_nb_of_credit_cards AS DOUBLE) AS cb_nb_of_credit_cards,
    CAST(b11.cb_avg_atm_withdrawal_count AS DOUBLE) AS cb_avg_atm_withdrawal_count,
    CAST(b11.cb_avg_atm_withdrawal_amount AS DOUBLE) AS cb_avg_atm_withdrawal_amount,
    CAST(b11.cb_sum_atm_withdrawal_amount AS DOUBLE) AS cb_sum_atm_withdrawal_amount,
    CAST(b11.cb_avg_withdrawal_count AS DOUBLE) AS cb_avg_withdrawal_count,
    CAST(b11.cb_avg_withdrawal_amount AS DOUBLE) AS cb_avg_withdrawal_amount,
    CAST(b11.cb_avg_pos_withdrawal_count AS DOUBLE) AS cb_avg_pos_withdrawal_count,
    CAST(b11.cb_avg_pos_withdrawal_amount AS DOUBLE) AS cb_avg_pos_withdrawal_amount,
    CAST(b11.cb_avg_day_past_due AS DOUBLE) AS cb_avg_day_past_due,
    CAST(b11.cb_avg_day_past_due_tolerated AS DOUBLE) AS cb_avg_day_past_due_tolerated,
    CAST(b12.MONTHS_BALANCE_sum AS DOUBLE) AS MONTHS_BALANCE_sum,
    CAST(b12.MONTHS_BALANCE_mean AS DOUBLE) AS MONTHS_BALANCE_mean,
    CAST(b12.MONTHS_BALANCE_max AS DOUBLE) AS MONTHS_BALANCE_max,
    CAST(b12.MONTHS_BALANCE_min AS DOUBLE) AS MONTHS_BALANCE_min,
    CAST(b12.MONTHS_BALANCE_std AS DOUBLE) AS MONTHS_BALANCE_std,
    CAST(b12.CNT_INSTALMENT_sum AS DOUBLE) AS CNT_INSTALMENT_sum,
    CAST(b12.CNT_INSTALMENT_mean AS DOUBLE) AS CNT_INSTALMENT_mean,
    CAST(b12.CNT_INSTALMENT_max AS DOUBLE) AS CNT_INSTALMENT_max,
    CAST(b12.CNT_INSTALMENT_min AS DOUBLE) AS CNT_INSTALMENT_min,
    CAST(b12.CNT_INSTALMENT_std AS DOUBLE) AS CNT_INSTALMENT_std,
    CAST(b12.CNT_INSTALMENT_FUTURE_sum AS DOUBLE) AS CNT_INSTALMENT_FUTURE_sum,
    CAST(b12.CNT_INSTALMENT_FUTURE_mean AS DOUBLE) AS CNT_INSTALMENT_FUTURE_mean,
    CAST(b12.CNT_INSTALMENT_FUTURE_max AS DOUBLE) AS CNT_INSTALMENT_FUTURE_max,
    CAST(b12.CNT_INSTALMENT_FUTURE_min AS DOUBLE) AS CNT_INSTALMENT_FUTURE_min,
    CAST(b12.CNT_INSTALMENT_FUTURE_std AS DOUBLE) AS CNT_INSTALMENT_FUTURE_std,
    CAST(b12.SK_DPD_DEF_sum AS DOUBLE) AS SK_DPD_DEF_sum,
    CAST(b12.SK_DPD_DEF_mean AS DOUBLE) AS SK_DPD_DEF_mean,
    CAST(b12.SK_DPD_DEF_max AS DOUBLE) AS SK_DPD_DEF_max,
    CAST(b12.SK_DPD_DEF_min AS DOUBLE) AS SK_DPD_DEF_min,
    CAST(b12.SK_DPD_DEF_std AS DOUBLE) AS SK_DPD_DEF_std,
    CAST(b12.SK_DPD_sum AS DOUBLE) AS SK_DPD_sum,
    CAST(b12.SK_DPD_mean AS DOUBLE) AS SK_DPD_mean,
    CAST(b12.SK_DPD_max AS DOUBLE) AS SK_DPD_max,
    CAST(b12.SK_DPD_std AS DOUBLE) AS SK_DPD_std,
    CAST(b12.SK_ID_CURR_count AS DOUBLE) AS SK_ID_CURR_count,
    CAST(b13.pos_cash_NAME_CONTRACT_STATUS_Active AS DOUBLE) AS pos_cash_NAME_CONTRACT_STATUS_Active,
    CAST(b13.pos_cash_NAME_CONTRACT_STATUS_Completed AS DOUBLE) AS pos_cash_NAME_CONTRACT_STATUS_Completed,
    CAST(b14.DIFF_EXPECTED_PMT_sum AS DOUBLE) AS DIFF_EXPECTED_PMT_sum,
    CAST(b14.DIFF_EXPECTED_PMT_mean AS DOUBLE) AS DIFF_EXPECTED_PMT_mean,
    CAST(b14.DIFF_EXPECTED_PMT_max AS DOUBLE) AS DIFF_EXPECTED_PMT_max,
    CAST(b14.DIFF_EXPECTED_PMT_min AS DOUBLE) AS DIFF_EXPECTED_PMT_min,
    CAST(b14.DIFF_EXPECTED_PMT_std AS DOUBLE) AS DIFF_EXPECTED_PMT_std,
    CAST(b14.DIFF_EXPECTED_PMT_count AS DOUBLE) AS DIFF_EXPECTED_PMT_count,
    CAST(b14.DAYS_LATE_sum AS DOUBLE) AS DAYS_LATE_sum,
    CAST(b14.DAYS_LATE_mean AS DOUBLE) AS DAYS_LATE_mean,
    CAST(b14.DAYS_LATE_max AS DOUBLE) AS DAYS_LATE_max,
    CAST(b14.DAYS_LATE_min AS DOUBLE) AS DAYS_LATE_min,
    CAST(b14.DAYS_LATE_std AS DOUBLE) AS DAYS_LATE_std,
    CAST(b14.DAYS_LATE_count AS DOUBLE) AS DAYS_LATE_count
  FROM spine s
  JOIN (
    WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
    SELECT SK_ID_CURR,
           CAST(CASE WHEN CODE_GENDER = 'F' THEN 1 ELSE 0 END AS INTEGER) AS isWoman,
           CAST(CASE WHEN FLAG_OWN_REALTY = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS FLAG_OWN_REALTY,
           OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE,
           REGION_POPULATION_RELATIVE, REGION_RATING_CLIENT_W_CITY, REG_CITY_NOT_LIVE_CITY, CNT_CHILDREN,
           CNT_FAM_MEMBERS, FLAG_DOCUMENT_3, FLAG_MOBIL, FLAG_WORK_PHONE, FLOORSMAX_AVG, FLOORSMIN_AVG,
           YEARS_BUILD_AVG, APARTMENTS_AVG, COMMONAREA_AVG, LIVINGAREA_MODE, YEARS_BEGINEXPLUATATION_MODE,
           LANDAREA_MODE, BASEMENTAREA_MODE, TOTALAREA_MODE, NONLIVINGAREA_MEDI, AMT_REQ_CREDIT_BUREAU_MON,
           AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
    FROM app
  ) b1 ON b1.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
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
    SELECT a.SK_ID_CURR, d_NAME_CONTRACT_TYPE.code AS NAME_CONTRACT_TYPE, d_NAME_TYPE_SUITE.code AS NAME_TYPE_SUITE, d_OCCUPATION_TYPE.code AS OCCUPATION_TYPE, d_ORGANIZATION_TYPE.code AS ORGANIZATION_TYPE, d_NAME_INCOME_TYPE.code AS NAME_INCOME_TYPE, d_NAME_EDUCATION_TYPE.code AS NAME_EDUCATION_TYPE, d_NAME_FAMILY_STATUS.code AS NAME_FAMILY_STATUS, d_NAME_HOUSING_TYPE.code AS NAME_HOUSING_TYPE
    FROM app a
    LEFT JOIN dict d_NAME_CONTRACT_TYPE ON d_NAME_CONTRACT_TYPE.column_name = 'NAME_CONTRACT_TYPE' AND d_NAME_CONTRACT_TYPE.value IS NOT DISTINCT FROM a.NAME_CONTRACT_TYPE
    LEFT JOIN dict d_NAME_TYPE_SUITE ON d_NAME_TYPE_SUITE.column_name = 'NAME_TYPE_SUITE' AND d_NAME_TYPE_SUITE.value IS NOT DISTINCT FROM a.NAME_TYPE_SUITE
    LEFT JOIN dict d_OCCUPATION_TYPE ON d_OCCUPATION_TYPE.column_name = 'OCCUPATION_TYPE' AND d_OCCUPATION_TYPE.value IS NOT DISTINCT FROM a.OCCUPATION_TYPE
    LEFT JOIN dict d_ORGANIZATION_TYPE ON d_ORGANIZATION_TYPE.column_name = 'ORGANIZATION_TYPE' AND d_ORGANIZATION_TYPE.value IS NOT DISTINCT FROM a.ORGANIZATION_TYPE
    LEFT JOIN dict d_NAME_INCOME_TYPE ON d_NAME_INCOME_TYPE.column_name = 'NAME_INCOME_TYPE' AND d_NAME_INCOME_TYPE.value IS NOT DISTINCT FROM a.NAME_INCOME_TYPE
    LEFT JOIN dict d_NAME_EDUCATION_TYPE ON d_NAME_EDUCATION_TYPE.column_name = 'NAME_EDUCATION_TYPE' AND d_NAME_EDUCATION_TYPE.value IS NOT DISTINCT FROM a.NAME_EDUCATION_TYPE
    LEFT JOIN dict d_NAME_FAMILY_STATUS ON d_NAME_FAMILY_STATUS.column_name = 'NAME_FAMILY_STATUS' AND d_NAME_FAMILY_STATUS.value IS NOT DISTINCT FROM a.NAME_FAMILY_STATUS
    LEFT JOIN dict d_NAME_HOUSING_TYPE ON d_NAME_HOUSING_TYPE.column_name = 'NAME_HOUSING_TYPE' AND d_NAME_HOUSING_TYPE.value IS NOT DISTINCT FROM a.NAME_HOUSING_TYPE
  ) b2 ON b2.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
    SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY,
           AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS credit_income_ratio,
           AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS annuity_income_ratio,
           AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS credit_annuity_ratio,
           AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS credit_price_ratio,
           AMT_INCOME_TOTAL / NULLIF(CAST(CNT_CHILDREN AS DOUBLE) + CAST(0.00001 AS DOUBLE), 0) AS income_per_child,
           AMT_CREDIT / NULLIF(CAST(CNT_CHILDREN AS DOUBLE) + CAST(0.00001 AS DOUBLE), 0) AS credit_per_child,
           AMT_INCOME_TOTAL / NULLIF(CNT_FAM_MEMBERS, 0) AS income_per_person,
           AMT_CREDIT / NULLIF(CNT_FAM_MEMBERS, 0) AS credit_per_person,
           AMT_INCOME_TOTAL / NULLIF(CNT_FAM_MEMBERS - CNT_CHILDREN, 0) AS income_per_adult,
           AMT_CREDIT / NULLIF(CNT_FAM_MEMBERS - CNT_CHILDREN, 0) AS credit_per_adult
    FROM app
  ) b3 ON b3.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
    SELECT SK_ID_CURR, CAST(CASE WEEKDAY_APPR_PROCESS_START WHEN 'MONDAY' THEN 0 WHEN 'TUESDAY' THEN 1 WHEN 'WEDNESDAY' THEN 2 WHEN 'THURSDAY' THEN 3 WHEN 'FRIDAY' THEN 4 WHEN 'SATURDAY' THEN 5 WHEN 'SUNDAY' THEN 6 END AS INTEGER) AS dayOfWeek, HOUR_APPR_PROCESS_START
    FROM app
  ) b4 ON b4.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
    SELECT SK_ID_CURR, AMT_GOODS_PRICE, AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS credit_price_ratio
    FROM app
  ) b5 ON b5.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test), y AS (
      SELECT SK_ID_CURR, OWN_CAR_AGE, CNT_FAM_MEMBERS, CNT_CHILDREN,
             -CAST(DAYS_BIRTH AS DOUBLE) / 365.25::DOUBLE AS years_birth,
             -CAST(DAYS_EMPLOYED AS DOUBLE) / 365.25::DOUBLE AS years_employed,
             -CAST(DAYS_REGISTRATION AS DOUBLE) / 365.25::DOUBLE AS years_registration,
             -CAST(DAYS_ID_PUBLISH AS DOUBLE) / 365.25::DOUBLE AS years_id_publish,
             -CAST(NULLIF(DAYS_LAST_PHONE_CHANGE, 0) AS DOUBLE) / 365.25::DOUBLE AS years_last_phone_change
      FROM app)
    SELECT SK_ID_CURR, years_birth, years_employed, years_registration, years_id_publish, years_last_phone_change,
           OWN_CAR_AGE, CAST(CNT_FAM_MEMBERS - CNT_CHILDREN AS DOUBLE) AS count_adults,
           OWN_CAR_AGE / NULLIF(years_birth, 0) AS car_age_birth_ratio,
           OWN_CAR_AGE / NULLIF(years_employed, 0) AS car_age_employment_ratio,
           years_employed / NULLIF(years_birth, 0) AS employment_birth_ratio,
           years_last_phone_change / NULLIF(years_birth, 0) AS phone_age_birth_ratio,
           years_last_phone_change / NULLIF(years_employed, 0) AS phone_age_employment_ratio
    FROM y
  ) b6 ON b6.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test)
    SELECT a.SK_ID_CURR,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_TYPE = 'Consumer loans') AS BIGINT) AS p_total_consumer_loans,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_TYPE = 'Cash loans') AS BIGINT) AS p_total_cash_loans,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused') AS BIGINT) AS p_total_application_refused,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Canceled') AS BIGINT) AS p_total_application_canceled,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Approved') AS BIGINT) AS p_total_application_approved,
      COALESCE(avg(CASE WHEN p.NAME_CONTRACT_STATUS = 'Refused' THEN p.AMT_APPLICATION ELSE 0 END), 0) AS p_avg_application_refused,
      COALESCE(avg(CASE WHEN p.NAME_CONTRACT_STATUS = 'Approved' THEN p.AMT_APPLICATION ELSE 0 END), 0) AS p_avg_application_approved,
      COALESCE(avg(CASE WHEN p.NAME_CONTRACT_STATUS = 'Unused offer' THEN p.AMT_APPLICATION ELSE 0 END), 0) AS p_avg_application_unused,
      COALESCE(avg(CASE WHEN p.NAME_CONTRACT_STATUS IN ('Approved', 'Unused offer') THEN 1.0 ELSE 0.0 END)::DOUBLE, 0) AS p_ratio_app_approved_total,
      COALESCE(avg(p.AMT_APPLICATION - p.AMT_CREDIT), 0) AS p_avg_diff_asked_offered,
      COALESCE(avg(p.CNT_PAYMENT), 0) AS p_avg_payment_schedule,
      COALESCE(avg(p.AMT_ANNUITY), 0) AS p_avg_annuity,
      COALESCE(avg(p.CNT_PAYMENT), 0) / NULLIF(any_value(a.AMT_ANNUITY), 0) AS p_ratio_annuity_p_app,
      avg(p.AMT_DOWN_PAYMENT) AS p_avg_down_payment
    FROM app a LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR
    GROUP BY a.SK_ID_CURR
  ) b7 ON b7.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
    latest AS (
      SELECT SK_ID_CURR, CREDIT_CURRENCY FROM (
        SELECT SK_ID_CURR, CREDIT_CURRENCY,
               row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU DESC) AS rn
        FROM bureau) WHERE rn = 1
    ),
    g AS (
      SELECT a.SK_ID_CURR,
        CAST(count(b.SK_ID_CURR) AS BIGINT) AS b_total_prev_applications,
        CAST(count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Active') AS BIGINT) AS b_current_active_credit,
        CAST(count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Sold') AS BIGINT) AS b_sold_credit,
        CAST(count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Bad debt') AS BIGINT) AS b_bad_debt_credit,
        CASE WHEN count(b.SK_ID_CURR) = 0 THEN 0.0
             ELSE (count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Active'))::DOUBLE / count(b.SK_ID_CURR) END AS b_active_applications_ratio,
        CAST(count(DISTINCT b.CREDIT_TYPE) AS BIGINT) AS b_nb_distinct_credit_type,
        COALESCE(sum(b.AMT_CREDIT_SUM), 0) AS b_total_prev_credit,
        COALESCE(sum(CASE WHEN b.CREDIT_ACTIVE = 'Active' THEN b.AMT_CREDIT_SUM END), 0) AS b_active_credit_amount,
        COALESCE(sum(b.AMT_CREDIT_SUM_DEBT), 0) AS b_current_debt,
        COALESCE(sum(b.AMT_CREDIT_MAX_OVERDUE), 0) AS b_current_overdue,
        COALESCE(CAST(max(-b.DAYS_CREDIT) AS DOUBLE) / 365.25::DOUBLE, 99) AS b_first_credit_years_ago,
        COALESCE(CAST(min(-b.DAYS_CREDIT) AS DOUBLE) / 365.25::DOUBLE, 99) AS b_last_credit_years_ago,
        COALESCE(max(b.DAYS_CREDIT_ENDDATE) / 365.25::DOUBLE, -99) AS b_existing_credit_close_date,
        COALESCE(max(-b.DAYS_ENDDATE_FACT) / 365.25::DOUBLE, 99) AS b_years_since_no_card_credit,
        CAST(COALESCE(sum(b.CNT_CREDIT_PROLONG), 0) AS BIGINT) AS b_credit_days_extension
      FROM app a LEFT JOIN bureau b ON b.SK_ID_CURR = a.SK_ID_CURR
      GROUP BY a.SK_ID_CURR
    )
    SELECT g.SK_ID_CURR, b_total_prev_applications, b_current_active_credit, b_sold_credit, b_bad_debt_credit,
           b_active_applications_ratio, b_nb_distinct_credit_type, b_total_prev_credit, b_active_credit_amount,
           b_current_debt, b_current_overdue, b_first_credit_years_ago, b_last_credit_years_ago,
           b_existing_credit_close_date, b_years_since_no_card_credit,
           CAST(CASE l.CREDIT_CURRENCY WHEN 'currency_1' THEN 0 WHEN 'currency_2' THEN 1 WHEN 'currency_3' THEN 2 ELSE 3 END AS INTEGER) AS b_currency,
           b_credit_days_extension
    FROM g LEFT JOIN latest l ON l.SK_ID_CURR = g.SK_ID_CURR
  ) b8 ON b8.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test)
    SELECT a.SK_ID_CURR,
      avg(-CAST(p.DAYS_DECISION AS DOUBLE)) / 365.25::DOUBLE AS p_avg_years_decision,
      avg(CASE WHEN p.NAME_CONTRACT_TYPE IS DISTINCT FROM 'Revolving loans' THEN -p.DAYS_FIRST_DUE END) / 365.25::DOUBLE AS p_avg_years_first_due,
      avg(CASE WHEN p.NAME_CONTRACT_TYPE IS DISTINCT FROM 'Revolving loans' THEN -p.DAYS_LAST_DUE_1ST_VERSION END) / 365.25::DOUBLE AS p_avg_years_last_due_1st_version,
      avg(p.HOUR_APPR_PROCESS_START)::DOUBLE AS p_avg_hour_start,
      CAST(count(*) FILTER (WHERE p.NAME_CONTRACT_TYPE = 'Revolving loans') AS BIGINT) AS p_count_revolving_loans
    FROM app a LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR
    GROUP BY a.SK_ID_CURR
  ) b9 ON b9.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
    fs AS (SELECT SELLERPLACE_AREA AS v, count(*) AS f FROM previous_application WHERE SELLERPLACE_AREA IS NOT NULL GROUP BY 1),
    fc AS (SELECT CHANNEL_TYPE AS v, count(*) AS f FROM previous_application WHERE CHANNEL_TYPE IS NOT NULL GROUP BY 1)
    SELECT a.SK_ID_CURR, avg(fs.f)::DOUBLE AS p_avg_seller_size, avg(fc.f)::DOUBLE AS p_avg_channel_size
    FROM app a
    LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR
    LEFT JOIN fs ON fs.v = p.SELLERPLACE_AREA
    LEFT JOIN fc ON fc.v = p.CHANNEL_TYPE
    GROUP BY a.SK_ID_CURR
  ) b10 ON b10.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test)
    SELECT a.SK_ID_CURR,
      CAST(count(DISTINCT c.SK_ID_PREV) AS BIGINT) AS cb_nb_of_credit_cards,
      avg(c.CNT_DRAWINGS_ATM_CURRENT) AS cb_avg_atm_withdrawal_count,
      avg(c.AMT_DRAWINGS_ATM_CURRENT) AS cb_avg_atm_withdrawal_amount,
      sum(c.AMT_DRAWINGS_ATM_CURRENT) AS cb_sum_atm_withdrawal_amount,
      avg(c.CNT_DRAWINGS_CURRENT)::DOUBLE AS cb_avg_withdrawal_count,
      avg(c.AMT_DRAWINGS_CURRENT) AS cb_avg_withdrawal_amount,
      avg(c.CNT_DRAWINGS_POS_CURRENT) AS cb_avg_pos_withdrawal_count,
      avg(c.AMT_DRAWINGS_POS_CURRENT) AS cb_avg_pos_withdrawal_amount,
      avg(c.SK_DPD)::DOUBLE AS cb_avg_day_past_due,
      avg(c.SK_DPD_DEF)::DOUBLE AS cb_avg_day_past_due_tolerated
    FROM app a LEFT JOIN credit_card_balance c ON c.SK_ID_CURR = a.SK_ID_CURR
    GROUP BY a.SK_ID_CURR
  ) b11 ON b11.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
    g AS (
      SELECT SK_ID_CURR,
      CAST(COALESCE(sum(MONTHS_BALANCE), 0) AS DOUBLE) AS MONTHS_BALANCE_sum, CAST(avg(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_mean, CAST(max(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_max,
      CAST(min(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_min,
      CAST(stddev_samp(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_std,
      CAST(COALESCE(sum(CNT_INSTALMENT), 0) AS DOUBLE) AS CNT_INSTALMENT_sum, CAST(avg(CNT_INSTALMENT) AS DOUBLE) AS CNT_INSTALMENT_mean, CAST(max(CNT_INSTALMENT) AS DOUBLE) AS CNT_INSTALMENT_max,
      CAST(min(CNT_INSTALMENT) AS DOUBLE) AS CNT_INSTALMENT_min,
      CAST(stddev_samp(CNT_INSTALMENT) AS DOUBLE) AS CNT_INSTALMENT_std,
      CAST(COALESCE(sum(CNT_INSTALMENT_FUTURE), 0) AS DOUBLE) AS CNT_INSTALMENT_FUTURE_sum, CAST(avg(CNT_INSTALMENT_FUTURE) AS DOUBLE) AS CNT_INSTALMENT_FUTURE_mean, CAST(max(CNT_INSTALMENT_FUTURE) AS DOUBLE) AS CNT_INSTALMENT_FUTURE_max,
      CAST(min(CNT_INSTALMENT_FUTURE) AS DOUBLE) AS CNT_INSTALMENT_FUTURE_min,
      CAST(stddev_samp(CNT_INSTALMENT_FUTURE) AS DOUBLE) AS CNT_INSTALMENT_FUTURE_std,
      CAST(COALESCE(sum(SK_DPD_DEF), 0) AS DOUBLE) AS SK_DPD_DEF_sum, CAST(avg(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_mean, CAST(max(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_max,
      CAST(min(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_min,
      CAST(stddev_samp(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_std,
      CAST(COALESCE(sum(SK_DPD), 0) AS DOUBLE) AS SK_DPD_sum, CAST(avg(SK_DPD) AS DOUBLE) AS SK_DPD_mean, CAST(max(SK_DPD) AS DOUBLE) AS SK_DPD_max,
      CAST(stddev_samp(SK_DPD) AS DOUBLE) AS SK_DPD_std,
      CAST(count(*) AS BIGINT) AS SK_ID_CURR_count
      FROM pos_cash_balance GROUP BY SK_ID_CURR)
    SELECT a.SK_ID_CURR, g.* EXCLUDE (SK_ID_CURR) FROM app a LEFT JOIN g ON g.SK_ID_CURR = a.SK_ID_CURR
  ) b12 ON b12.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test), latest AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF,
               row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC, NAME_CONTRACT_STATUS ASC NULLS LAST,
                                  SK_ID_CURR ASC NULLS LAST, CNT_INSTALMENT ASC NULLS LAST, CNT_INSTALMENT_FUTURE ASC NULLS LAST,
                                  SK_DPD ASC NULLS LAST, SK_DPD_DEF ASC NULLS LAST) AS rn
        FROM pos_cash_balance WHERE MONTHS_BALANCE IS NOT NULL) WHERE rn = 1
    ),
    g AS (SELECT SK_ID_CURR,
            CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS BIGINT) AS pos_cash_NAME_CONTRACT_STATUS_Active,
            CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS BIGINT) AS pos_cash_NAME_CONTRACT_STATUS_Completed
          FROM latest GROUP BY SK_ID_CURR)
    SELECT a.SK_ID_CURR, g.pos_cash_NAME_CONTRACT_STATUS_Active, g.pos_cash_NAME_CONTRACT_STATUS_Completed
    FROM app a LEFT JOIN g ON g.SK_ID_CURR = a.SK_ID_CURR
  ) b13 ON b13.SK_ID_CURR = s.SK_ID_CURR
  JOIN (
    WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
    r AS (SELECT SK_ID_CURR, AMT_INSTALMENT - AMT_PAYMENT AS DIFF_EXPECTED_PMT,
                 DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DAYS_LATE FROM installments_payments),
    g AS (SELECT SK_ID_CURR,
      CAST(COALESCE(sum(DIFF_EXPECTED_PMT), 0) AS DOUBLE) AS DIFF_EXPECTED_PMT_sum, avg(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_mean, max(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_max, min(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_min,
      stddev_samp(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_std, CAST(count(DIFF_EXPECTED_PMT) AS BIGINT) AS DIFF_EXPECTED_PMT_count,
      CAST(COALESCE(sum(DAYS_LATE), 0) AS DOUBLE) AS DAYS_LATE_sum, avg(DAYS_LATE) AS DAYS_LATE_mean, max(DAYS_LATE) AS DAYS_LATE_max, min(DAYS_LATE) AS DAYS_LATE_min,
      stddev_samp(DAYS_LATE) AS DAYS_LATE_std, CAST(count(DAYS_LATE) AS BIGINT) AS DAYS_LATE_count
          FROM r GROUP BY SK_ID_CURR)
    SELECT a.SK_ID_CURR, g.* EXCLUDE (SK_ID_CURR) FROM app a LEFT JOIN g ON g.SK_ID_CURR = a.SK_ID_CURR
  ) b14 ON b14.SK_ID_CURR = s.SK_ID_CURR
),
long AS (
  SELECT SK_ID_CURR, split, TARGET, feature, value FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (isWoman, FLAG_OWN_REALTY, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE, REGION_POPULATION_RELATIVE, REGION_RATING_CLIENT_W_CITY, REG_CITY_NOT_LIVE_CITY, CNT_CHILDREN, CNT_FAM_MEMBERS, FLAG_DOCUMENT_3, FLAG_MOBIL, FLAG_WORK_PHONE, FLOORSMAX_AVG, FLOORSMIN_AVG, YEARS_BUILD_AVG, APARTMENTS_AVG, COMMONAREA_AVG, LIVINGAREA_MODE, YEARS_BEGINEXPLUATATION_MODE, LANDAREA_MODE, BASEMENTAREA_MODE, TOTALAREA_MODE, NONLIVINGAREA_MEDI, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, NAME_CONTRACT_TYPE, NAME_TYPE_SUITE, OCCUPATION_TYPE, ORGANIZATION_TYPE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, credit_income_ratio, annuity_income_ratio, credit_annuity_ratio, credit_price_ratio, income_per_child, credit_per_child, income_per_person, credit_per_person, income_per_adult, credit_per_adult, dayOfWeek, HOUR_APPR_PROCESS_START, AMT_GOODS_PRICE, years_birth, years_employed, years_registration, years_id_publish, years_last_phone_change, OWN_CAR_AGE, count_adults, car_age_birth_ratio, car_age_employment_ratio, employment_birth_ratio, phone_age_birth_ratio, phone_age_employment_ratio, p_total_consumer_loans, p_total_cash_loans, p_total_application_refused, p_total_application_canceled, p_total_application_approved, p_avg_application_refused, p_avg_application_approved, p_avg_application_unused, p_ratio_app_approved_total, p_avg_diff_asked_offered, p_avg_payment_schedule, p_avg_annuity, p_ratio_annuity_p_app, p_avg_down_payment, b_total_prev_applications, b_current_active_credit, b_sold_credit, b_bad_debt_credit, b_active_applications_ratio, b_nb_distinct_credit_type, b_total_prev_credit, b_active_credit_amount, b_current_debt, b_current_overdue, b_first_credit_years_ago, b_last_credit_years_ago, b_existing_credit_close_date, b_years_since_no_card_credit, b_currency, b_credit_days_extension, p_avg_years_decision, p_avg_years_first_due, p_avg_years_last_due_1st_version, p_avg_hour_start, p_count_revolving_loans, p_avg_seller_size, p_avg_channel_size, cb_nb_of_credit_cards, cb_avg_atm_withdrawal_count, cb_avg_atm_withdrawal_amount, cb_sum_atm_withdrawal_amount, cb_avg_withdrawal_count, cb_avg_withdrawal_amount, cb_avg_pos_withdrawal_count, cb_avg_pos_withdrawal_amount, cb_avg_day_past_due, cb_avg_day_past_due_tolerated, MONTHS_BALANCE_sum, MONTHS_BALANCE_mean, MONTHS_BALANCE_max, MONTHS_BALANCE_min, MONTHS_BALANCE_std, CNT_INSTALMENT_sum, CNT_INSTALMENT_mean, CNT_INSTALMENT_max, CNT_INSTALMENT_min, CNT_INSTALMENT_std, CNT_INSTALMENT_FUTURE_sum, CNT_INSTALMENT_FUTURE_mean, CNT_INSTALMENT_FUTURE_max, CNT_INSTALMENT_FUTURE_min, CNT_INSTALMENT_FUTURE_std, SK_DPD_DEF_sum, SK_DPD_DEF_mean, SK_DPD_DEF_max, SK_DPD_DEF_min, SK_DPD_DEF_std, SK_DPD_sum, SK_DPD_mean, SK_DPD_max, SK_DPD_std, SK_ID_CURR_count, pos_cash_NAME_CONTRACT_STATUS_Active, pos_cash_NAME_CONTRACT_STATUS_Completed, DIFF_EXPECTED_PMT_sum, DIFF_EXPECTED_PMT_mean, DIFF_EXPECTED_PMT_max, DIFF_EXPECTED_PMT_min, DIFF_EXPECTED_PMT_std, DIFF_EXPECTED_PMT_count, DAYS_LATE_sum, DAYS_LATE_mean, DAYS_LATE_max, DAYS_LATE_min, DAYS_LATE_std, DAYS_LATE_count))
)
SELECT SK_ID_CURR, split, TARGET, feature, value FROM long
