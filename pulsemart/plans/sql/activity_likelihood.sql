SELECT address_country, time_of_day, activity_name, exercises,
       exercises / SUM(exercises) OVER (PARTITION BY address_country, time_of_day) AS likelihood
FROM (
    SELECT address_country, time_of_day, activity_name, COUNT(*) AS exercises
    FROM (SELECT DISTINCT address_country, time_of_day, activity_name, user_key, activity_id,
                          latitude, longitude, CAST(event_datetime AS DATE) AS d
          FROM star)
    GROUP BY address_country, time_of_day, activity_name
)
