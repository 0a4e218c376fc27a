SELECT 'dim_users' AS table_name, user_id AS id, start_date, end_date FROM dim_users
WHERE end_date IS NOT NULL AND NOT end_date > start_date
UNION ALL
SELECT 'dim_activities', activity_id, start_date, end_date FROM dim_activities
WHERE end_date IS NOT NULL AND NOT end_date > start_date
