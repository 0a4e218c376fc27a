SELECT _raw_id, 'origin_country_code' AS column_name, origin_country_code AS value FROM user_changes
WHERE origin_country_code NOT IN (SELECT alpha2 FROM country_codes)
UNION ALL SELECT _raw_id, 'address_country_code', address_country_code FROM user_changes
WHERE address_country_code NOT IN (SELECT alpha2 FROM country_codes)
UNION ALL SELECT _raw_id, 'origin_country_name', origin_country_name FROM user_changes
WHERE origin_country_name NOT IN (SELECT name FROM country_codes)
UNION ALL SELECT _raw_id, 'address_country_name', address_country_name FROM user_changes
WHERE address_country_name NOT IN (SELECT name FROM country_codes)
