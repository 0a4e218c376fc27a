SELECT user_key, activity_key, event_datetime, count(*) AS copies FROM fact
WHERE user_key IS NOT NULL AND activity_key IS NOT NULL AND event_datetime IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
