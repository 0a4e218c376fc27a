SELECT * FROM (
    SELECT 'raw_id_not_null' AS check_name, count_if(_raw_id IS NULL) AS failures FROM user_changes
    UNION ALL SELECT 'extracted_at_not_null', count_if(_extracted_at IS NULL) FROM user_changes
    UNION ALL SELECT 'user_id_not_null', count_if(user_id IS NULL) FROM user_changes
    UNION ALL SELECT 'raw_id_unique', count(*) FROM (
        SELECT _raw_id FROM user_changes WHERE _raw_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'change_unique', count(*) FROM (
        SELECT concat_ws('-', CAST(user_id AS VARCHAR), CAST(_cdc_updated_at AS VARCHAR))
        FROM user_changes GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'no_ingest_errors', count_if(_ingest_meta IS NOT NULL
        AND NOT coalesce(len(_ingest_meta.errors) = 0, false)) FROM user_changes
    UNION ALL SELECT 'user_id_between', count_if(user_id NOT BETWEEN 10001 AND 19999) FROM user_changes
    UNION ALL SELECT 'height_between', count_if(height NOT BETWEEN 100 AND 300) FROM user_changes
    UNION ALL SELECT 'weight_between', count_if(weight NOT BETWEEN 30 AND 500) FROM user_changes
    UNION ALL SELECT 'date_of_birth_between', count_if(date_of_birth > 0
        AND NOT (date_of_birth > 19000101 AND date_of_birth < 20991231)) FROM user_changes
    UNION ALL SELECT 'race_accepted', count(DISTINCT race) FROM user_changes
        WHERE race NOT IN ('W', 'H', 'B', 'A', 'O')
    UNION ALL SELECT 'blood_type_accepted', count(DISTINCT blood_type) FROM user_changes
        WHERE blood_type NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')
    UNION ALL SELECT 'origin_code_exists', count(*) FROM user_changes
        WHERE origin_country_code NOT IN (SELECT alpha2 FROM country_codes)
    UNION ALL SELECT 'origin_name_exists', count(*) FROM user_changes
        WHERE origin_country_name NOT IN (SELECT name FROM country_codes)
    UNION ALL SELECT 'address_code_exists', count(*) FROM user_changes
        WHERE address_country_code NOT IN (SELECT alpha2 FROM country_codes)
    UNION ALL SELECT 'address_name_exists', count(*) FROM user_changes
        WHERE address_country_name NOT IN (SELECT name FROM country_codes)
)
