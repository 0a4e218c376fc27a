, lags AS (
    SELECT CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS DATE) AS event_date,
           CAST(floor((epoch_us(extracted_at) - CAST("timestamp" AS BIGINT) * 1000000) / 1000000) AS BIGINT) AS lag
    FROM stg_heart_rates
)
SELECT event_date, COUNT(*) AS readings, count_if(lag > 86400) AS late_readings,
       MAX(lag) AS max_lag_seconds, AVG(lag) AS avg_lag_seconds
FROM lags
GROUP BY 1
