WITH credits AS (
  SELECT c.SK_ID_CURR, c.SK_ID_BUREAU,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '0') AS m_0,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '1') AS m_1,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '2') AS m_2,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '3') AS m_3,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '4') AS m_4,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = '5') AS m_5,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = 'C') AS m_C,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS = 'X') AS m_X,
         count(DISTINCT b.MONTHS_BALANCE) FILTER (WHERE b.STATUS IS NULL OR b.STATUS NOT IN ('0', '1', '2', '3', '4', '5', 'C', 'X')) AS m_other
  FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) c JOIN bureau_balance b USING (SK_ID_BUREAU)
  GROUP BY c.SK_ID_CURR, c.SK_ID_BUREAU
)
SELECT a.SK_ID_CURR, count(c.SK_ID_BUREAU) AS bb_credits,
       sum(m_0)::BIGINT AS bb_months_0_sum, avg(m_0) AS bb_months_0_mean, max(m_0) AS bb_months_0_max,
       sum(m_1)::BIGINT AS bb_months_1_sum, avg(m_1) AS bb_months_1_mean, max(m_1) AS bb_months_1_max,
       sum(m_2)::BIGINT AS bb_months_2_sum, avg(m_2) AS bb_months_2_mean, max(m_2) AS bb_months_2_max,
       sum(m_3)::BIGINT AS bb_months_3_sum, avg(m_3) AS bb_months_3_mean, max(m_3) AS bb_months_3_max,
       sum(m_4)::BIGINT AS bb_months_4_sum, avg(m_4) AS bb_months_4_mean, max(m_4) AS bb_months_4_max,
       sum(m_5)::BIGINT AS bb_months_5_sum, avg(m_5) AS bb_months_5_mean, max(m_5) AS bb_months_5_max,
       sum(m_C)::BIGINT AS bb_months_C_sum, avg(m_C) AS bb_months_C_mean, max(m_C) AS bb_months_C_max,
       sum(m_X)::BIGINT AS bb_months_X_sum, avg(m_X) AS bb_months_X_mean, max(m_X) AS bb_months_X_max,
       sum(m_other)::BIGINT AS bb_months_other_sum, avg(m_other) AS bb_months_other_mean, max(m_other) AS bb_months_other_max
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) a
LEFT JOIN credits c USING (SK_ID_CURR)
GROUP BY a.SK_ID_CURR
