, publications AS (
    SELECT unnest(range(TIMESTAMP '2024-05-01 03:00:00', TIMESTAMP '2026-01-02 00:00:00', INTERVAL 1 MONTH)) AS published_at
),
changes AS (
    SELECT 'user' AS kind, user_id AS id, last_update, deleted_at, extracted_at FROM stg_users
    UNION ALL SELECT 'activity', activity_id, last_update, deleted_at, extracted_at FROM stg_activities
),
seen AS (SELECT * FROM publications JOIN changes ON extracted_at <= published_at),
followed AS (
    SELECT *, LEAD(last_update) OVER (PARTITION BY published_at, kind, id ORDER BY last_update, extracted_at) AS next_start
    FROM seen WHERE last_update IS NOT NULL
),
versions AS (
    SELECT f.published_at, f.kind, f.id, f.last_update AS start_date, coalesce(d.deleted_at, f.next_start, f.published_at) AS end_date
    FROM followed f LEFT JOIN (SELECT * FROM seen WHERE deleted_at IS NOT NULL) d
         ON f.published_at = d.published_at AND f.kind = d.kind AND f.id = d.id
)
SELECT p.published_at, CAST(date_trunc('month', r.event_datetime) AS DATE) AS "month", count(*) AS readings,
       CAST(sum(r.heart_rate) AS BIGINT) AS heart_rate_total, sum(r.heart_rate) / count(*) AS avg_heart_rate
FROM publications p
JOIN readings r ON r.extracted_at <= p.published_at AND r.heart_rate IS NOT NULL
JOIN versions u ON u.kind = 'user' AND u.published_at = p.published_at AND u.id = r.user_id
     AND r.event_datetime BETWEEN u.start_date AND u.end_date
JOIN versions a ON a.kind = 'activity' AND a.published_at = p.published_at AND a.id = r.activity_id
     AND r.event_datetime BETWEEN a.start_date AND a.end_date
GROUP BY ALL
