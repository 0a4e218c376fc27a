SELECT * FROM stg_heart_rates
