SELECT * FROM stg_users
