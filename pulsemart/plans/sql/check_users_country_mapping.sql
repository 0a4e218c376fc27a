SELECT u._raw_id, 'address' AS kind, u.address_country_code AS country_code,
       u.address_country_name AS country_name, c.name AS correct_name
FROM user_changes u JOIN country_codes c ON u.address_country_code = c.alpha2
WHERE u.address_country_name <> c.name
UNION ALL
SELECT u._raw_id, 'origin', u.origin_country_code, u.origin_country_name, c.name
FROM user_changes u JOIN country_codes c ON u.origin_country_code = c.alpha2
WHERE u.origin_country_name <> c.name
