SELECT user_id, "timestamp", count(*) AS copies FROM hr_raw
WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
