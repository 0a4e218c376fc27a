SELECT * FROM (
    SELECT 'raw_id_not_null' AS check_name, count_if(_raw_id IS NULL) AS failures FROM hr_raw
    UNION ALL SELECT 'extracted_at_not_null', count_if(_extracted_at IS NULL) FROM hr_raw
    UNION ALL SELECT 'meta_not_null', count_if(meta IS NULL) FROM hr_raw
    UNION ALL SELECT 'user_id_not_null', count_if(user_id IS NULL) FROM hr_raw
    UNION ALL SELECT 'timestamp_not_null', count_if("timestamp" IS NULL) FROM hr_raw
    UNION ALL SELECT 'heart_rate_not_null', count_if(heart_rate IS NULL) FROM hr_raw
    UNION ALL SELECT 'timestamp_between', count_if(regexp_full_match("timestamp", '[+-]?[0-9]+')
        AND TRY_CAST("timestamp" AS BIGINT) NOT BETWEEN 1711929600 AND 1767229200) FROM hr_raw
    UNION ALL SELECT 'heart_rate_between', count_if(regexp_full_match(heart_rate, '[+-]?[0-9]+')
        AND TRY_CAST(heart_rate AS BIGINT) NOT BETWEEN 5 AND 300) FROM hr_raw
    UNION ALL SELECT 'source_file_like', count_if(_source_file NOT LIKE
        'topics/hr-data-topic/year=%/month=%/day=%/hour=%/hr-data-topic+_+%.json') FROM hr_raw
    UNION ALL SELECT 'no_ingest_errors', count_if(_ingest_meta IS NOT NULL
        AND NOT coalesce(len(_ingest_meta.errors) = 0, false)) FROM hr_raw
    UNION ALL SELECT 'raw_id_unique', count(*) FROM (
        SELECT _raw_id FROM hr_raw WHERE _raw_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'user_second_unique', count(*) FROM (
        SELECT concat_ws('-', user_id, "timestamp") AS k FROM hr_raw GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'columns_match', 0
)
