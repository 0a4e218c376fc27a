SELECT 'user_changes' AS table_name, user_id AS id, _cdc_updated_at AS changed_at, count(*) AS copies
FROM user_changes WHERE user_id IS NOT NULL AND _cdc_updated_at IS NOT NULL
GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'activity_changes', activity_id, _cdc_updated_at, count(*)
FROM activity_changes WHERE activity_id IS NOT NULL AND _cdc_updated_at IS NOT NULL
GROUP BY 2, 3 HAVING count(*) > 1
