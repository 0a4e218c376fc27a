SELECT CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS DATE) AS event_date,
       COUNT(*) AS new_readings, MIN(extracted_at) AS first_extracted_at, MAX(extracted_at) AS last_extracted_at
FROM stg_heart_rates
WHERE extracted_at > TIMESTAMP '2025-06-01 02:45:00'
GROUP BY 1
