-- Non-null occurrences of each CHANNEL_TYPE value; the NULL group counts 0.
SELECT CHANNEL_TYPE, CAST(count(CHANNEL_TYPE) AS BIGINT) AS n FROM previous_application GROUP BY CHANNEL_TYPE
