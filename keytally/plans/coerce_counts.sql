-- Text counts as 32-bit integers, NULL when not one.
SELECT rec_id, TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS cnt
FROM activity_records
