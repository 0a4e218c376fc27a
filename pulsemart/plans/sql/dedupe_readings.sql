SELECT user_id, "timestamp",
       arg_min(heart_rate, extracted_at) AS heart_rate, arg_min(activity_id, extracted_at) AS activity_id,
       arg_min(latitude, extracted_at) AS latitude, arg_min(longitude, extracted_at) AS longitude,
       MIN(extracted_at) AS extracted_at, COUNT(*) AS copies
FROM stg_heart_rates
GROUP BY user_id, "timestamp"
