-- The activity records as loaded, every row once.
SELECT rec_id, city_id, school_id, user_id, cnt, loaded_at FROM activity_records
