-- Plain sum of readable counts per city.
SELECT city_id,
       CAST(sum(coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0)) AS BIGINT) AS cnt
FROM activity_records GROUP BY city_id
