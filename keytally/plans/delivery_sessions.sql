-- Runs of deliveries with at most 12 hours between them, for each city.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, file_name, landed_at, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
files AS (SELECT city_id, file_name, landed_at, count(*) AS n FROM good GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN landed_at - lag(landed_at) OVER w > INTERVAL 12 HOURS THEN 1 ELSE 0 END AS starts
  FROM files WINDOW w AS (PARTITION BY city_id ORDER BY landed_at, file_name)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY city_id ORDER BY landed_at, file_name) AS run FROM marked),
runs AS (
  SELECT city_id, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS deliveries,
         CAST(sum(n) AS BIGINT) AS lines
  FROM numbered GROUP BY city_id, run)
SELECT *, epoch_us(started_at - lag(ended_at) OVER (PARTITION BY city_id ORDER BY started_at)) / 3600000000.0 AS gap_hours
FROM runs
