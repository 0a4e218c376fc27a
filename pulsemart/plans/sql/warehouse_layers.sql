-- Staged tables, both versioned dimensions, the fact and the star view, as
-- DuckDB common table expressions over the raw tables (hr_raw, user_changes,
-- activity_changes). Query files in this folder select from these names.
stg_heart_rates AS (
    SELECT user_id, "timestamp",
           CASE WHEN regexp_full_match(heart_rate, '[+-]?[0-9]+') THEN TRY_CAST(heart_rate AS INTEGER) END AS heart_rate,
           meta.activity_id AS activity_id,
           meta.location.latitude AS latitude,
           meta.location.longitude AS longitude,
           _extracted_at AS extracted_at
    FROM hr_raw
    WHERE CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END > 1712343600
),
stg_users AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, first_name, last_name,
           CAST(date_of_birth AS INTEGER) AS date_of_birth, sex,
           CAST(height AS INTEGER) AS height, CAST(weight AS INTEGER) AS weight,
           blood_type, race, origin_country_code, origin_country_name, address,
           address_country_code, address_country_name, last_update,
           _cdc_deleted_at AS deleted_at, _extracted_at AS extracted_at
    FROM user_changes
),
stg_activities AS (
    SELECT CAST(activity_id AS VARCHAR) AS activity_id, activity_name, last_update,
           _cdc_deleted_at AS deleted_at, _extracted_at AS extracted_at
    FROM activity_changes
),
user_live AS (
    SELECT *, LEAD(last_update) OVER (PARTITION BY user_id ORDER BY last_update, extracted_at) AS next_start
    FROM stg_users WHERE last_update IS NOT NULL
),
user_deletes AS (SELECT user_id, deleted_at AS delete_at FROM stg_users WHERE deleted_at IS NOT NULL),
dim_users AS (
    SELECT md5(coalesce(l.user_id, '<null>') || '-' || coalesce(CAST(l.last_update AS VARCHAR), '<null>')) AS user_key,
           l.user_id, first_name, last_name,
           CASE WHEN regexp_full_match(CAST(date_of_birth AS VARCHAR), '[0-9]{8}')
                THEN TRY_CAST(TRY_STRPTIME(CAST(date_of_birth AS VARCHAR), '%Y%m%d') AS DATE) END AS date_of_birth,
           sex, height, weight, blood_type, race, origin_country_name AS origin_country, address,
           address_country_name AS address_country, l.last_update AS start_date,
           coalesce(d.delete_at, l.next_start) AS end_date
    FROM user_live l LEFT JOIN user_deletes d ON l.user_id = d.user_id
),
activity_live AS (
    SELECT *, LEAD(last_update) OVER (PARTITION BY activity_id ORDER BY last_update, extracted_at) AS next_start
    FROM stg_activities WHERE last_update IS NOT NULL
),
activity_deletes AS (SELECT activity_id, deleted_at AS delete_at FROM stg_activities WHERE deleted_at IS NOT NULL),
dim_activities AS (
    SELECT md5(coalesce(l.activity_id, '<null>') || '-' || coalesce(CAST(l.last_update AS VARCHAR), '<null>')) AS activity_key,
           l.activity_id, activity_name, l.last_update AS start_date,
           coalesce(d.delete_at, l.next_start) AS end_date
    FROM activity_live l LEFT JOIN activity_deletes d ON l.activity_id = d.activity_id
),
readings AS (
    SELECT *, CAST("timestamp" AS BIGINT) AS epoch,
           make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS event_datetime
    FROM stg_heart_rates
),
matched AS (
    SELECT r.*, u.user_key, a.activity_key, CAST(r.event_datetime AS DATE) AS event_date
    FROM readings r
    JOIN dim_users u ON r.user_id = u.user_id
         AND r.event_datetime BETWEEN u.start_date AND coalesce(u.end_date, TIMESTAMP '2026-01-01 00:00:00')
    JOIN dim_activities a ON r.activity_id = a.activity_id
         AND r.event_datetime BETWEEN a.start_date AND coalesce(a.end_date, TIMESTAMP '2026-01-01 00:00:00')
),
fact AS (
    SELECT user_key, activity_key, event_date, strftime(event_datetime, '%H:%M:%S') AS event_time,
           event_datetime, heart_rate,
           LAG(heart_rate) OVER (PARTITION BY user_key, activity_id, latitude, longitude, event_date
                                 ORDER BY epoch, heart_rate NULLS FIRST) AS previous_heart_rate,
           MAX(heart_rate) OVER ex AS max_heart_rate,
           MIN(heart_rate) OVER ex AS min_heart_rate,
           CASE WHEN COUNT(heart_rate) OVER ex > 0 THEN
               floor((200 * SUM(heart_rate) OVER ex + COUNT(heart_rate) OVER ex)::DOUBLE
                     / (2 * COUNT(heart_rate) OVER ex)) / 100.0 END AS avg_heart_rate,
           latitude, longitude, activity_id
    FROM matched
    WINDOW ex AS (PARTITION BY user_key, activity_id, latitude, longitude, event_date)
),
star AS (
    SELECT f.user_key, f.activity_key, f.event_datetime, f.heart_rate, f.avg_heart_rate,
           f.latitude, f.longitude, u.user_id, u.sex, u.date_of_birth, u.race, u.blood_type,
           u.address_country, a.activity_id, a.activity_name,
           month(f.event_date) AS month_of_year, year(f.event_date) AS year_number,
           CASE WHEN hour(f.event_datetime) < 6 THEN 'Night' WHEN hour(f.event_datetime) < 12 THEN 'Morning'
                WHEN hour(f.event_datetime) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day
    FROM fact f
    JOIN dim_users u ON f.user_key = u.user_key
    JOIN dim_activities a ON f.activity_key = a.activity_key
),
star_aged AS (
    SELECT *,
           CAST(floor((year(CAST(event_datetime AS DATE)) - year(date_of_birth)
                 - CASE WHEN month(event_datetime) < month(date_of_birth)
                          OR (month(event_datetime) = month(date_of_birth) AND day(event_datetime) < day(date_of_birth))
                        THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS age_band,
           CASE WHEN coalesce(address_country IN ('Lunaria', 'Marvosa', 'Zeloria', 'Brisk Islands', 'Ondara', 'São Teval'), false)
                THEN CASE WHEN month(event_datetime) IN (12, 1, 2) THEN 'summer' WHEN month(event_datetime) IN (3, 4, 5) THEN 'autumn'
                          WHEN month(event_datetime) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END
                ELSE CASE WHEN month(event_datetime) IN (12, 1, 2) THEN 'winter' WHEN month(event_datetime) IN (3, 4, 5) THEN 'spring'
                          WHEN month(event_datetime) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END END AS season
    FROM star
)
