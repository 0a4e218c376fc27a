SELECT * FROM dim_activities
