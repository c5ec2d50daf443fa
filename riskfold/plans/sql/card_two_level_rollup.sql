-- Highest matured-instalment count per card, summed over each applicant's cards.
WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
per_card AS (SELECT SK_ID_CURR, SK_ID_PREV, max(CNT_INSTALMENT_MATURE_CUM) AS m FROM credit_card_balance GROUP BY 1, 2)
SELECT a.SK_ID_CURR, sum(pc.m)::DOUBLE AS instalments_per_app
FROM app a LEFT JOIN per_card pc ON pc.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR
