SELECT * FROM dim_users
WHERE start_date <= TIMESTAMP '2025-01-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < end_date)
