-- Per city and landing day: the sum of users' latest counts (largest line_id among
-- lines landed so far) at the end of the day, and the change from the previous day.
WITH parsed AS (
  SELECT line_id, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, landed_at, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, CAST(landed_at AS DATE) AS day, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
days AS (SELECT DISTINCT city_id, day FROM good),
pairs AS (SELECT DISTINCT city_id, user_id FROM good),
as_of AS (
  SELECT d.city_id, d.day, p.user_id,
         (SELECT arg_max(g.n, g.line_id) FROM good g
          WHERE g.city_id = d.city_id AND g.user_id = p.user_id AND g.day <= d.day) AS v
  FROM days d JOIN pairs p ON p.city_id = d.city_id),
totals AS (
  SELECT city_id, day, CAST(coalesce(sum(v), 0) AS BIGINT) AS total FROM as_of GROUP BY 1, 2)
SELECT city_id, day, total,
       CAST(total - coalesce(lag(total) OVER (PARTITION BY city_id ORDER BY day), 0) AS BIGINT) AS change
FROM totals
