SELECT 'raw' AS schema_name, 'hr_raw' AS table_name, (SELECT COUNT(*) FROM hr_raw) AS row_count
UNION ALL SELECT 'raw', 'user_changes', (SELECT COUNT(*) FROM user_changes)
UNION ALL SELECT 'raw', 'activity_changes', (SELECT COUNT(*) FROM activity_changes)
UNION ALL SELECT 'raw', 'country_codes', (SELECT COUNT(*) FROM country_codes)
UNION ALL SELECT 'staging', 'stg_heart_rates', (SELECT COUNT(*) FROM stg_heart_rates)
UNION ALL SELECT 'staging', 'stg_users', (SELECT COUNT(*) FROM stg_users)
UNION ALL SELECT 'staging', 'stg_activities', (SELECT COUNT(*) FROM stg_activities)
UNION ALL SELECT 'serving', 'dim_users', (SELECT COUNT(*) FROM dim_users)
UNION ALL SELECT 'serving', 'dim_activities', (SELECT COUNT(*) FROM dim_activities)
UNION ALL SELECT 'serving', 'dim_dates', 73049
UNION ALL SELECT 'serving', 'dim_times', 86400
UNION ALL SELECT 'serving', 'fct_heart_rates', (SELECT COUNT(*) FROM fact)
