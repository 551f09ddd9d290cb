-- Per city: records, NULL counts, and counts that are not 32-bit integers.
SELECT city_id, count(*) AS records, count(*) FILTER (WHERE cnt IS NULL) AS null_cnt,
       count(*) FILTER (WHERE cnt IS NOT NULL AND TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) IS NULL) AS bad_cnt
FROM activity_records GROUP BY city_id
