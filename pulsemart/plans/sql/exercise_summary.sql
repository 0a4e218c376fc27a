SELECT f.user_key, a.activity_id, f.latitude, f.longitude, f.event_date,
       COUNT(*) AS readings, MIN(f.event_datetime) AS first_reading, MAX(f.event_datetime) AS last_reading,
       MAX(f.heart_rate) AS max_heart_rate, MIN(f.heart_rate) AS min_heart_rate,
       CASE WHEN COUNT(f.heart_rate) > 0 THEN
           floor((200 * SUM(f.heart_rate) + COUNT(f.heart_rate))::DOUBLE / (2 * COUNT(f.heart_rate))) / 100.0 END AS avg_heart_rate
FROM fact f JOIN dim_activities a ON f.activity_key = a.activity_key
GROUP BY f.user_key, a.activity_id, f.latitude, f.longitude, f.event_date
