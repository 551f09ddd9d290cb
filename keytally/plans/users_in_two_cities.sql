-- Stays of one user in two cities with a day in common.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, file_name, landed_at, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
days AS (
  SELECT DISTINCT user_id, city_id,
         TRY_CAST(regexp_extract(file_name, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') AS DATE) AS day
  FROM good WHERE user_id <> ''),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER w > 7 THEN 1 ELSE 0 END AS starts
  FROM days WHERE day IS NOT NULL WINDOW w AS (PARTITION BY user_id, city_id ORDER BY day)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id, city_id ORDER BY day) AS stay FROM marked),
stays AS (
  SELECT user_id, city_id, min(day) AS from_day, max(day) AS to_day FROM numbered GROUP BY user_id, city_id, stay)
SELECT a.user_id, a.city_id AS city_a, b.city_id AS city_b,
       greatest(a.from_day, b.from_day) AS from_day, least(a.to_day, b.to_day) AS to_day
FROM stays a JOIN stays b
  ON a.user_id = b.user_id AND a.city_id < b.city_id AND a.from_day <= b.to_day AND b.from_day <= a.to_day
