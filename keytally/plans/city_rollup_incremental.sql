-- Per city the total of users' latest counts, and the last landing day that changed it.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, file_name, landed_at, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
daily AS (
  SELECT city_id, user_id, CAST(landed_at AS DATE) AS day, max(line_id) AS line_id, arg_max(n, line_id) AS n
  FROM good GROUP BY ALL),
current AS (
  SELECT city_id, user_id, day, arg_max(n, line_id) OVER (PARTITION BY city_id, user_id ORDER BY day) AS v FROM daily),
changes AS (
  SELECT city_id, day, v - coalesce(lag(v) OVER (PARTITION BY city_id, user_id ORDER BY day), 0) AS change FROM current),
cities AS (SELECT city_id, day, sum(change) AS change FROM changes GROUP BY ALL)
SELECT city_id, CAST(sum(change) AS BIGINT) AS total,
       coalesce(max(day) FILTER (change <> 0), min(day)) AS changed_on
FROM cities GROUP BY city_id
