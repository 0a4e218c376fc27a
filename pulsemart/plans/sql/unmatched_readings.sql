SELECT r.user_id, r."timestamp", r.activity_id, r.heart_rate, r.extracted_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = r.user_id
                             AND r.event_datetime BETWEEN u.start_date AND coalesce(u.end_date, TIMESTAMP '2026-01-01 00:00:00'))
                 THEN 'no_user_version'
            WHEN NOT EXISTS (SELECT 1 FROM dim_activities a WHERE a.activity_id = r.activity_id) THEN 'unknown_activity'
            ELSE 'no_activity_version' END AS reason
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = r.user_id
                  AND r.event_datetime BETWEEN u.start_date AND coalesce(u.end_date, TIMESTAMP '2026-01-01 00:00:00'))
   OR NOT EXISTS (SELECT 1 FROM dim_activities a WHERE a.activity_id = r.activity_id
                  AND r.event_datetime BETWEEN a.start_date AND coalesce(a.end_date, TIMESTAMP '2026-01-01 00:00:00'))
