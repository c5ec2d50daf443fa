-- Weekday index, weekend flag and sine/cosine of weekday (period 7) and hour (period 24).
WITH app AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test), d AS (SELECT SK_ID_CURR, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START, CAST(CASE WEEKDAY_APPR_PROCESS_START WHEN 'MONDAY' THEN 0 WHEN 'TUESDAY' THEN 1 WHEN 'WEDNESDAY' THEN 2 WHEN 'THURSDAY' THEN 3 WHEN 'FRIDAY' THEN 4 WHEN 'SATURDAY' THEN 5 WHEN 'SUNDAY' THEN 6 END AS INTEGER) AS dayOfWeek FROM app)
SELECT SK_ID_CURR, dayOfWeek,
       CAST(CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('SATURDAY', 'SUNDAY') THEN 1 ELSE 0 END AS INTEGER) AS isOccidentalWeekend,
       cos(2 * pi() * dayOfWeek / 7.0) AS cos_dayOfWeek,
       sin(2 * pi() * dayOfWeek / 7.0) AS sin_dayOfWeek,
       cos(2 * pi() * HOUR_APPR_PROCESS_START / 24.0) AS cos_hour_start,
       sin(2 * pi() * HOUR_APPR_PROCESS_START / 24.0) AS sin_hour_start
FROM d
