-- First load of each group of repeated records (equal text columns, NULLs equal).
SELECT rec_id, city_id, school_id, user_id, cnt, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, school_id, user_id, cnt ORDER BY rec_id) AS k
  FROM activity_records) WHERE k = 1
