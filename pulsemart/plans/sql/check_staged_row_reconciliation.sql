SELECT expected, actual FROM (
    SELECT (SELECT count(*) FROM hr_raw) - (SELECT count(*) FROM hr_raw
            WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND CAST("timestamp" AS BIGINT) <= 1712343600) AS expected,
           (SELECT count(*) FROM stg_heart_rates) AS actual)
WHERE expected <> actual
