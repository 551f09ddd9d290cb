-- Per city: the sum of users' latest counts, with and without files that were sent again.
WITH deliveries AS (
  SELECT file_name, landed_at, min(line_id) AS first_id, list(line ORDER BY line_id) AS body
  FROM activity_lines GROUP BY file_name, landed_at),
marked AS (
  SELECT file_name, landed_at, first_id > min(first_id) OVER (PARTITION BY body) AS again FROM deliveries),
parsed AS (
  SELECT line_id, again, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, again, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines JOIN marked USING (file_name, landed_at))),
latest AS (
  SELECT f[1] AS city_id, f[3] AS user_id, arg_max(n, line_id) AS n, arg_max(n, line_id) FILTER (WHERE NOT again) AS clean
  FROM (SELECT *, coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
        FROM parsed WHERE len(f) >= 4)
  GROUP BY 1, 2)
SELECT city_id, CAST(sum(n) AS BIGINT) AS total, CAST(sum(clean) AS BIGINT) AS clean_total FROM latest GROUP BY city_id
