SELECT 'race' AS column_name, race AS value, count(*) AS rows FROM user_changes
WHERE race NOT IN ('W', 'H', 'B', 'A', 'O') GROUP BY 2
UNION ALL
SELECT 'blood_type', blood_type, count(*) FROM user_changes
WHERE blood_type NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-') GROUP BY 2
