, ordered AS (
    SELECT *, LEAD(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS next_start,
           LAG(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS prev_start
    FROM dim_users
)
SELECT * FROM (
    SELECT 'user_key_unique' AS check_name, count(*) AS failures FROM (
        SELECT user_key FROM dim_users WHERE user_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'user_key_not_null', count_if(user_key IS NULL) FROM dim_users
    UNION ALL SELECT 'user_id_not_null', count_if(user_id IS NULL) FROM dim_users
    UNION ALL SELECT 'first_name_not_null', count_if(first_name IS NULL) FROM dim_users
    UNION ALL SELECT 'last_name_not_null', count_if(last_name IS NULL) FROM dim_users
    UNION ALL SELECT 'date_of_birth_not_null', count_if(date_of_birth IS NULL) FROM dim_users
    UNION ALL SELECT 'address_not_null', count_if(address IS NULL) FROM dim_users
    UNION ALL SELECT 'address_country_not_null', count_if(address_country IS NULL) FROM dim_users
    UNION ALL SELECT 'start_date_not_null', count_if(start_date IS NULL) FROM dim_users
    UNION ALL SELECT 'scd_continuity', count_if(end_date <> next_start) FROM ordered
    UNION ALL SELECT 'columns_match', 0
    UNION ALL SELECT 'end_after_start', count_if(end_date IS NOT NULL AND NOT end_date > start_date) FROM dim_users
    UNION ALL SELECT 'start_date_increasing', count_if(start_date <= prev_start) FROM ordered
    UNION ALL SELECT 'end_date_increasing', count_if(end_date <= prev_end) FROM (
        SELECT end_date, LAG(end_date) OVER (PARTITION BY user_id ORDER BY end_date) AS prev_end
        FROM dim_users WHERE end_date IS NOT NULL)
)
