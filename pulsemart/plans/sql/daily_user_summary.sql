, per_day AS (
    SELECT user_id, CAST(event_datetime AS DATE) AS event_date, user_key, activity_id, activity_name,
           latitude, longitude, heart_rate
    FROM star
)
SELECT s.user_id, s.event_date, s.readings, e.exercises, s.activities, s.min_heart_rate,
       s.max_heart_rate, s.avg_heart_rate
FROM (SELECT user_id, event_date, COUNT(*) AS readings, COUNT(DISTINCT activity_name) AS activities,
             MIN(heart_rate) AS min_heart_rate, MAX(heart_rate) AS max_heart_rate,
             AVG(heart_rate) AS avg_heart_rate
      FROM per_day GROUP BY user_id, event_date) s
JOIN (SELECT user_id, event_date, COUNT(*) AS exercises
      FROM (SELECT DISTINCT user_id, event_date, user_key, activity_id, latitude, longitude FROM per_day)
      GROUP BY user_id, event_date) e
  ON s.user_id IS NOT DISTINCT FROM e.user_id AND s.event_date IS NOT DISTINCT FROM e.event_date
