SELECT newest, lag_seconds, coalesce(lag_seconds > 86460, true) AS stale FROM (
    SELECT max(event_datetime) AS newest,
           date_diff('second', max(event_datetime), TIMESTAMP '2026-01-01 02:31:00') AS lag_seconds
    FROM fact)
