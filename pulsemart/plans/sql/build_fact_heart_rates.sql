SELECT user_key, activity_key, event_date, event_time, event_datetime, heart_rate, previous_heart_rate,
       max_heart_rate, min_heart_rate, avg_heart_rate, latitude, longitude
FROM fact
