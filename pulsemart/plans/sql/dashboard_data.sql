SELECT CAST(date_trunc('month', event_datetime) AS DATE) AS month, address_country, activity_name, sex, age_band,
       COUNT(*) AS readings, SUM(heart_rate) AS heart_rate_total, SUM(heart_rate) / COUNT(*) AS avg_heart_rate
FROM (SELECT *, CAST(10 * floor((year(event_datetime) - year(date_of_birth)
                     - CASE WHEN strftime(event_datetime, '%m%d') < strftime(date_of_birth, '%m%d') THEN 1 ELSE 0 END) / 10) AS INTEGER) AS age_band
      FROM star)
WHERE heart_rate IS NOT NULL
  AND address_country IN ('Arvandia', 'Belmora', 'Calvessa', 'Doranth', 'Elbrecht', 'Fenmarch',
                          'Grelland', 'Hallvik', 'Istrona', 'Jorvale', 'Korsett')
GROUP BY ALL
