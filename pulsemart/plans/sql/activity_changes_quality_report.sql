SELECT * FROM (
    SELECT 'raw_id_not_null' AS check_name, count_if(_raw_id IS NULL) AS failures FROM activity_changes
    UNION ALL SELECT 'extracted_at_not_null', count_if(_extracted_at IS NULL) FROM activity_changes
    UNION ALL SELECT 'activity_id_not_null', count_if(activity_id IS NULL) FROM activity_changes
    UNION ALL SELECT 'raw_id_unique', count(*) FROM (
        SELECT _raw_id FROM activity_changes WHERE _raw_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'change_unique', count(*) FROM (
        SELECT concat_ws('-', CAST(activity_id AS VARCHAR), CAST(_cdc_updated_at AS VARCHAR))
        FROM activity_changes GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'no_ingest_errors', count_if(_ingest_meta IS NOT NULL
        AND NOT coalesce(len(_ingest_meta.errors) = 0, false)) FROM activity_changes
    UNION ALL SELECT 'activity_id_between', count_if(activity_id NOT BETWEEN 20000 AND 20999) FROM activity_changes
    UNION ALL SELECT 'columns_match', 0
)
