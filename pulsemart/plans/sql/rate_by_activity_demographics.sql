SELECT activity_name, sex, age_band, COUNT(*) AS readings, AVG(heart_rate) AS avg_heart_rate,
       MIN(heart_rate) AS min_heart_rate, MAX(heart_rate) AS max_heart_rate
FROM star_aged
GROUP BY activity_name, sex, age_band
