SELECT user_key, activity_key, event_datetime, heart_rate, avg_heart_rate, latitude, longitude,
       user_id, sex, date_of_birth, race, blood_type, address_country, activity_id, activity_name,
       month_of_year, year_number, time_of_day
FROM star
