-- Holdout when the first eight hex digits of md5('42:key'), as a fraction of 16^8, fall below 0.2.
SELECT SK_ID_CURR,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'holdout' ELSE 'fit' END AS split
FROM application_train
