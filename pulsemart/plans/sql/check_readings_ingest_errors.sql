SELECT _raw_id, _source_file, _ingest_meta.errors AS errors FROM hr_raw
WHERE _ingest_meta IS NOT NULL AND NOT coalesce(len(_ingest_meta.errors) = 0, false)
