SELECT activity_name, address_country, COUNT(*) AS readings, COUNT(DISTINCT user_id) AS users,
       AVG(heart_rate) AS avg_heart_rate, MIN(heart_rate) AS min_heart_rate, MAX(heart_rate) AS max_heart_rate
FROM star
GROUP BY activity_name, address_country
