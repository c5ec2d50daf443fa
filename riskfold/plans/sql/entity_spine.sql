-- Every applicant with its split and label.
SELECT SK_ID_CURR, 'train' AS split, CAST(TARGET AS INTEGER) AS TARGET FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'test', CAST(NULL AS INTEGER) FROM application_test
