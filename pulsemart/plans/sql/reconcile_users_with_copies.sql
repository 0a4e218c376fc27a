WITH copies AS (SELECT DISTINCT snapshot_at FROM user_snapshots),
latest AS (
    SELECT snapshot_at, u.*
    FROM copies JOIN user_changes u ON u._cdc_updated_at <= snapshot_at
    QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshot_at, user_id
                               ORDER BY _cdc_updated_at DESC, _cdc_position DESC, _extracted_at DESC, _raw_id DESC) = 1
),
compared AS (
    SELECT COALESCE(l.snapshot_at, c.snapshot_at) AS snapshot_at, COALESCE(l.user_id, c.user_id) AS user_id,
           l.user_id IS NULL AS not_in_log, c.user_id IS NULL AS not_in_copy,
           list_filter([CASE WHEN l.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
                        CASE WHEN l.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END,
                        CASE WHEN l.date_of_birth IS DISTINCT FROM c.date_of_birth THEN 'date_of_birth' END,
                        CASE WHEN l.sex IS DISTINCT FROM c.sex THEN 'sex' END,
                        CASE WHEN l.height IS DISTINCT FROM c.height THEN 'height' END,
                        CASE WHEN l.weight IS DISTINCT FROM c.weight THEN 'weight' END,
                        CASE WHEN l.blood_type IS DISTINCT FROM c.blood_type THEN 'blood_type' END,
                        CASE WHEN l.race IS DISTINCT FROM c.race THEN 'race' END,
                        CASE WHEN l.origin_country_code IS DISTINCT FROM c.origin_country_code THEN 'origin_country_code' END,
                        CASE WHEN l.origin_country_name IS DISTINCT FROM c.origin_country_name THEN 'origin_country_name' END,
                        CASE WHEN l.address IS DISTINCT FROM c.address THEN 'address' END,
                        CASE WHEN l.address_country_code IS DISTINCT FROM c.address_country_code THEN 'address_country_code' END,
                        CASE WHEN l.address_country_name IS DISTINCT FROM c.address_country_name THEN 'address_country_name' END,
                        CASE WHEN l.last_update IS DISTINCT FROM c.last_update THEN 'last_update' END], lambda x: x IS NOT NULL) AS names
    FROM (SELECT * FROM latest WHERE _cdc_deleted_at IS NULL) l
    FULL JOIN user_snapshots c ON l.snapshot_at = c.snapshot_at AND l.user_id = c.user_id
)
SELECT snapshot_at, user_id,
       CASE WHEN not_in_copy THEN 'only_in_log' WHEN not_in_log THEN 'only_in_copy' ELSE 'different' END AS problem,
       CASE WHEN NOT not_in_log AND NOT not_in_copy THEN names END AS differing_columns
FROM compared
WHERE not_in_log OR not_in_copy OR len(names) > 0
