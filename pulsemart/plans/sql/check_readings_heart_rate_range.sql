SELECT _raw_id, user_id, CAST(heart_rate AS INTEGER) AS heart_rate FROM hr_raw
WHERE regexp_full_match(heart_rate, '[+-]?[0-9]+') AND CAST(heart_rate AS BIGINT) NOT BETWEEN 5 AND 300
