-- Each earlier application joined with every history row of its applicant that is dated before its decision day.
WITH p AS (SELECT row_number() OVER () AS i, * FROM previous_application),
a AS (SELECT p.i, count(*) AS earlier_applications, count(*) FILTER (e.NAME_CONTRACT_STATUS = 'Refused') AS earlier_refused
      FROM p JOIN previous_application e ON e.SK_ID_CURR = p.SK_ID_CURR AND e.DAYS_DECISION < p.DAYS_DECISION GROUP BY p.i),
b AS (SELECT p.i, count(*) AS bureau_credits, sum(AMT_CREDIT_SUM) AS bureau_amount
      FROM p JOIN bureau c ON c.SK_ID_CURR = p.SK_ID_CURR AND c.DAYS_CREDIT < p.DAYS_DECISION GROUP BY p.i),
c AS (SELECT p.i, count(*) AS payments, avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS days_late_mean,
             max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS days_late_max, avg(AMT_INSTALMENT - AMT_PAYMENT) AS shortfall_mean
      FROM p JOIN installments_payments r ON r.SK_ID_CURR = p.SK_ID_CURR AND r.DAYS_ENTRY_PAYMENT < p.DAYS_DECISION GROUP BY p.i),
d AS (SELECT SK_ID_PREV, max(SK_DPD_DEF) AS worst
      FROM (SELECT SK_ID_PREV, SK_DPD_DEF FROM pos_cash_balance UNION ALL SELECT SK_ID_PREV, SK_DPD_DEF FROM credit_card_balance) GROUP BY SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION, coalesce(earlier_applications, 0) AS earlier_applications, coalesce(earlier_refused, 0) AS earlier_refused,
       coalesce(bureau_credits, 0) AS bureau_credits, coalesce(bureau_amount, 0) AS bureau_amount, coalesce(payments, 0) AS payments,
       days_late_mean, days_late_max, shortfall_mean, worst AS worst_days_past_due
FROM p LEFT JOIN a USING (i) LEFT JOIN b USING (i) LEFT JOIN c USING (i) LEFT JOIN d ON d.SK_ID_PREV = p.SK_ID_PREV
