-- Each (city, user)'s count on its line with the largest line_id.
WITH parsed AS (
  SELECT line_id,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4)
SELECT city_id, user_id, max(line_id) AS line_id, CAST(arg_max(n, line_id) AS INTEGER) AS cnt
FROM good GROUP BY city_id, user_id
