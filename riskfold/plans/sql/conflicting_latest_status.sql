-- Loans whose latest month holds two or more distinct statuses, NULL counted as one.
WITH m AS (
  SELECT SK_ID_PREV, max(MONTHS_BALANCE) AS MONTHS_BALANCE FROM pos_cash_balance
  WHERE MONTHS_BALANCE IS NOT NULL GROUP BY 1
)
SELECT p.SK_ID_PREV, m.MONTHS_BALANCE, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT coalesce(p.NAME_CONTRACT_STATUS, chr(0) || 'null')) AS BIGINT) AS n_statuses
FROM pos_cash_balance p JOIN m ON p.SK_ID_PREV = m.SK_ID_PREV AND p.MONTHS_BALANCE = m.MONTHS_BALANCE
GROUP BY p.SK_ID_PREV, m.MONTHS_BALANCE
HAVING count(DISTINCT coalesce(p.NAME_CONTRACT_STATUS, chr(0) || 'null')) >= 2
