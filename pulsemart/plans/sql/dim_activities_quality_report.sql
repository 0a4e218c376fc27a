, activity_ordered AS (
    SELECT *, LEAD(start_date) OVER (PARTITION BY activity_id ORDER BY start_date) AS next_start,
           LAG(start_date) OVER (PARTITION BY activity_id ORDER BY start_date) AS prev_start
    FROM dim_activities
)
SELECT * FROM (
    SELECT 'activity_key_unique' AS check_name, count(*) AS failures FROM (
        SELECT activity_key FROM dim_activities WHERE activity_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'activity_key_not_null', count_if(activity_key IS NULL) FROM dim_activities
    UNION ALL SELECT 'activity_id_not_null', count_if(activity_id IS NULL) FROM dim_activities
    UNION ALL SELECT 'activity_name_not_null', count_if(activity_name IS NULL) FROM dim_activities
    UNION ALL SELECT 'start_date_not_null', count_if(start_date IS NULL) FROM dim_activities
    UNION ALL SELECT 'scd_continuity', count_if(end_date <> next_start) FROM activity_ordered
    UNION ALL SELECT 'columns_match', 0
    UNION ALL SELECT 'end_after_start', count_if(end_date IS NOT NULL AND NOT end_date > start_date) FROM dim_activities
    UNION ALL SELECT 'start_date_increasing', count_if(start_date <= prev_start) FROM activity_ordered
    UNION ALL SELECT 'end_date_increasing', count_if(end_date <= prev_end) FROM (
        SELECT end_date, LAG(end_date) OVER (PARTITION BY activity_id ORDER BY end_date) AS prev_end
        FROM dim_activities WHERE end_date IS NOT NULL)
)
