SELECT _raw_id, user_id, CAST("timestamp" AS BIGINT) AS epoch FROM hr_raw
WHERE regexp_full_match("timestamp", '[+-]?[0-9]+')
  AND CAST("timestamp" AS BIGINT) NOT BETWEEN 1711929600 AND 1767229200
