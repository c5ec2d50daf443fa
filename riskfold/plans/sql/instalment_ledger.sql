-- Each instalment with what was due and paid. It is settled on the first payment day up to which all earlier payments cover the amount due.
WITH r AS (SELECT DISTINCT * FROM installments_payments),
due AS (SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, max(DAYS_INSTALMENT) AS due_day, max(AMT_INSTALMENT) AS amount_due,
               count(*) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL) AS payments,
               coalesce(sum(AMT_PAYMENT) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS amount_paid
        FROM r GROUP BY ALL),
upto AS (SELECT a.SK_ID_CURR, a.SK_ID_PREV, a.NUM_INSTALMENT_VERSION, a.NUM_INSTALMENT_NUMBER, a.DAYS_ENTRY_PAYMENT AS day, sum(b.AMT_PAYMENT) AS paid
         FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT FROM r WHERE AMT_PAYMENT IS NOT NULL) a
         JOIN r b ON a.SK_ID_CURR IS NOT DISTINCT FROM b.SK_ID_CURR AND a.SK_ID_PREV IS NOT DISTINCT FROM b.SK_ID_PREV
          AND a.NUM_INSTALMENT_VERSION IS NOT DISTINCT FROM b.NUM_INSTALMENT_VERSION AND a.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM b.NUM_INSTALMENT_NUMBER
          AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT
         GROUP BY ALL),
settled AS (SELECT d.*, (SELECT min(u.day) FROM upto u
                         WHERE u.SK_ID_CURR IS NOT DISTINCT FROM d.SK_ID_CURR AND u.SK_ID_PREV IS NOT DISTINCT FROM d.SK_ID_PREV
                           AND u.NUM_INSTALMENT_VERSION IS NOT DISTINCT FROM d.NUM_INSTALMENT_VERSION AND u.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM d.NUM_INSTALMENT_NUMBER
                           AND d.amount_due - u.paid < 0.0005) AS settled_day
            FROM due d)
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, due_day, amount_due, payments, amount_paid, settled_day,
       settled_day - due_day AS days_late, CASE WHEN amount_due - amount_paid < 0.0005 THEN 0 ELSE amount_due - amount_paid END AS amount_open
FROM settled
