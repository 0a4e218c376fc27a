SELECT * FROM stg_activities
