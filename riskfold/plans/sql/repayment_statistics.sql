-- Shortfall and lateness statistics for every applicant key found in the payments table.
WITH r AS (SELECT SK_ID_CURR, AMT_INSTALMENT - AMT_PAYMENT AS DIFF_EXPECTED_PMT,
                  DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DAYS_LATE FROM installments_payments)
SELECT SK_ID_CURR,
  CAST(COALESCE(sum(DIFF_EXPECTED_PMT), 0) AS DOUBLE) AS DIFF_EXPECTED_PMT_sum, avg(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_mean,
  max(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_max, min(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_min,
  stddev_samp(DIFF_EXPECTED_PMT) AS DIFF_EXPECTED_PMT_std, CAST(count(DIFF_EXPECTED_PMT) AS BIGINT) AS DIFF_EXPECTED_PMT_count,
  CAST(COALESCE(sum(DAYS_LATE), 0) AS DOUBLE) AS DAYS_LATE_sum, avg(DAYS_LATE) AS DAYS_LATE_mean,
  max(DAYS_LATE) AS DAYS_LATE_max, min(DAYS_LATE) AS DAYS_LATE_min,
  stddev_samp(DAYS_LATE) AS DAYS_LATE_std, CAST(count(DAYS_LATE) AS BIGINT) AS DAYS_LATE_count
FROM r GROUP BY SK_ID_CURR
