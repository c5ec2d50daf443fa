-- Monthly snapshots per applicant and status; other statuses and NULL go to _other.
WITH app AS (SELECT SK_ID_CURR, AMT_ANNUITY FROM application_train UNION ALL BY NAME SELECT SK_ID_CURR, AMT_ANNUITY FROM application_test),
g AS (SELECT SK_ID_CURR,
        CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS BIGINT) AS NAME_CONTRACT_STATUS_Active,
        CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS BIGINT) AS NAME_CONTRACT_STATUS_Completed,
        CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Signed') AS BIGINT) AS NAME_CONTRACT_STATUS_Signed,
        CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Demand') AS BIGINT) AS NAME_CONTRACT_STATUS_Demand,
        CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL
                              OR NAME_CONTRACT_STATUS NOT IN ('Active', 'Completed', 'Signed', 'Demand')) AS BIGINT) AS NAME_CONTRACT_STATUS_other
      FROM pos_cash_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, g.* EXCLUDE (SK_ID_CURR) FROM app a LEFT JOIN g ON g.SK_ID_CURR = a.SK_ID_CURR
