SELECT _raw_id, 'user_id' AS check_name, CAST(user_id AS BIGINT) AS value FROM user_changes
WHERE user_id NOT BETWEEN 10001 AND 19999
UNION ALL SELECT _raw_id, 'height', height FROM user_changes WHERE height NOT BETWEEN 100 AND 300
UNION ALL SELECT _raw_id, 'weight', weight FROM user_changes WHERE weight NOT BETWEEN 30 AND 500
UNION ALL SELECT _raw_id, 'date_of_birth', date_of_birth FROM user_changes
WHERE date_of_birth > 0 AND NOT (date_of_birth > 19000101 AND date_of_birth < 20991231)
