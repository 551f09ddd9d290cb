-- The ten cities with the largest sums of users' latest counts.
WITH parsed AS (
  SELECT line_id,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
totals AS (
  SELECT city_id, CAST(sum(v) AS BIGINT) AS total
  FROM (SELECT city_id, user_id, arg_max(n, line_id) AS v FROM good GROUP BY 1, 2)
  GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, city_id) AS INTEGER) AS rnk, city_id, total
  FROM totals) WHERE rnk <= 10
