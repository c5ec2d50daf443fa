-- Mean bureau and earlier-application identifiers per applicant.
WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
b AS (SELECT SK_ID_CURR, avg(SK_ID_BUREAU)::DOUBLE AS avg_magic_id_bureau FROM bureau GROUP BY 1),
p AS (SELECT SK_ID_CURR, avg(SK_ID_PREV)::DOUBLE AS avg_magic_id_prev FROM previous_application GROUP BY 1)
SELECT a.SK_ID_CURR, b.avg_magic_id_bureau, p.avg_magic_id_prev
FROM app a LEFT JOIN b ON b.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN p ON p.SK_ID_CURR = a.SK_ID_CURR
