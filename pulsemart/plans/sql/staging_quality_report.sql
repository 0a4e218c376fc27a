SELECT * FROM (
    SELECT 'readings_user_id_not_null' AS check_name, count_if(user_id IS NULL) AS failures FROM stg_heart_rates
    UNION ALL SELECT 'readings_timestamp_not_null', count_if("timestamp" IS NULL) FROM stg_heart_rates
    UNION ALL SELECT 'readings_heart_rate_not_null', count_if(heart_rate IS NULL) FROM stg_heart_rates
    UNION ALL SELECT 'readings_activity_id_not_null', count_if(activity_id IS NULL) FROM stg_heart_rates
    UNION ALL SELECT 'readings_latitude_between',
        count_if(TRY_CAST(latitude AS DOUBLE) NOT BETWEEN -90 AND 90) FROM stg_heart_rates
    UNION ALL SELECT 'readings_longitude_between',
        count_if(TRY_CAST(longitude AS DOUBLE) NOT BETWEEN -180 AND 180) FROM stg_heart_rates
    UNION ALL SELECT 'users_user_id_not_null', count_if(user_id IS NULL) FROM stg_users
    UNION ALL SELECT 'activities_activity_id_not_null', count_if(activity_id IS NULL) FROM stg_activities
)
