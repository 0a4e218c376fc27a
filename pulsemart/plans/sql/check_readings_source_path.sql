SELECT _raw_id, _source_file FROM hr_raw
WHERE _source_file NOT LIKE 'topics/hr-data-topic/year=%/month=%/day=%/hour=%/hr-data-topic+_+%.json'
