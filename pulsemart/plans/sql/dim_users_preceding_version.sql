, user_ordered AS (
    SELECT *, LEAD(coalesce(deleted_at, last_update)) OVER (
                  PARTITION BY user_id
                  ORDER BY coalesce(deleted_at, last_update), deleted_at IS NOT NULL, extracted_at) AS next_t
    FROM stg_users
)
SELECT md5(coalesce(user_id, '<null>') || '-' || coalesce(CAST(last_update AS VARCHAR), '<null>')) AS user_key,
       user_id, first_name, last_name,
       CASE WHEN regexp_full_match(CAST(date_of_birth AS VARCHAR), '[0-9]{8}')
            THEN TRY_CAST(TRY_STRPTIME(CAST(date_of_birth AS VARCHAR), '%Y%m%d') AS DATE) END AS date_of_birth,
       sex, height, weight, blood_type, race, origin_country_name AS origin_country, address,
       address_country_name AS address_country, last_update AS start_date, next_t AS end_date
FROM user_ordered
WHERE last_update IS NOT NULL
