, user_versions AS (
    SELECT user_id AS u_id, md5(coalesce(user_id, '<null>') || '-' || coalesce(CAST(last_update AS VARCHAR), '<null>')) AS user_key,
           last_update AS u_start,
           LEAD(coalesce(deleted_at, last_update)) OVER (
               PARTITION BY user_id
               ORDER BY coalesce(deleted_at, last_update), deleted_at IS NOT NULL, extracted_at) AS u_end,
           last_update IS NOT NULL AS live
    FROM stg_users
),
activity_versions AS (
    SELECT activity_id AS a_id, md5(coalesce(activity_id, '<null>') || '-' || coalesce(CAST(last_update AS VARCHAR), '<null>')) AS activity_key,
           last_update AS a_start,
           LEAD(coalesce(deleted_at, last_update)) OVER (
               PARTITION BY activity_id
               ORDER BY coalesce(deleted_at, last_update), deleted_at IS NOT NULL, extracted_at) AS a_end,
           last_update IS NOT NULL AS live
    FROM stg_activities
),
kept AS (
    SELECT r.*, u.user_key, a.activity_key, CAST(r.event_datetime AS DATE) AS event_date
    FROM readings r
    LEFT JOIN (SELECT * FROM user_versions WHERE live) u ON r.user_id = u.u_id
         AND u.u_start <= r.event_datetime AND r.event_datetime < coalesce(u.u_end, TIMESTAMP '2026-01-01 00:00:00')
    LEFT JOIN (SELECT * FROM activity_versions WHERE live) a ON r.activity_id = a.a_id
         AND a.a_start <= r.event_datetime AND r.event_datetime < coalesce(a.a_end, TIMESTAMP '2026-01-01 00:00:00')
)
SELECT user_key, activity_key, event_date, strftime(event_datetime, '%H:%M:%S') AS event_time, event_datetime,
       heart_rate,
       LAG(heart_rate) OVER (PARTITION BY user_id, user_key, activity_id, latitude, longitude, event_date
                             ORDER BY epoch, heart_rate NULLS FIRST) AS previous_heart_rate,
       MAX(heart_rate) OVER ex AS max_heart_rate, MIN(heart_rate) OVER ex AS min_heart_rate,
       CASE WHEN COUNT(heart_rate) OVER ex > 0 THEN
           floor((200 * SUM(heart_rate) OVER ex + COUNT(heart_rate) OVER ex)::DOUBLE / (2 * COUNT(heart_rate) OVER ex)) / 100.0 END
           AS avg_heart_rate,
       latitude, longitude
FROM kept
WINDOW ex AS (PARTITION BY user_id, user_key, activity_id, latitude, longitude, event_date)
