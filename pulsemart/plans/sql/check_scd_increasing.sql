SELECT 'dim_users' AS table_name, 'start_date' AS column_name, user_id AS id, start_date AS value,
       count(*) - 1 AS violations
FROM dim_users WHERE start_date IS NOT NULL GROUP BY user_id, start_date HAVING count(*) > 1
UNION ALL SELECT 'dim_users', 'end_date', user_id, end_date, count(*) - 1
FROM dim_users WHERE end_date IS NOT NULL GROUP BY user_id, end_date HAVING count(*) > 1
UNION ALL SELECT 'dim_activities', 'start_date', activity_id, start_date, count(*) - 1
FROM dim_activities WHERE start_date IS NOT NULL GROUP BY activity_id, start_date HAVING count(*) > 1
UNION ALL SELECT 'dim_activities', 'end_date', activity_id, end_date, count(*) - 1
FROM dim_activities WHERE end_date IS NOT NULL GROUP BY activity_id, end_date HAVING count(*) > 1
