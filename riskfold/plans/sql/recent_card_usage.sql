-- The card measures over rows with MONTHS_BALANCE from -3 to -1 only.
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
FROM app a LEFT JOIN credit_card_balance c ON c.SK_ID_CURR = a.SK_ID_CURR AND c.MONTHS_BALANCE BETWEEN -3 AND -1
GROUP BY a.SK_ID_CURR
