SELECT address_country, age_band, season, COUNT(*) AS readings, COUNT(DISTINCT user_id) AS users,
       AVG(heart_rate) AS avg_heart_rate
FROM star_aged
GROUP BY address_country, age_band, season
