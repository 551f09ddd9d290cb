-- Distinct users and well-formed lines per city.
WITH parsed AS (
  SELECT CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b FROM activity_lines))
SELECT f[1] AS city_id, count(DISTINCT f[3]) AS users, count(*) AS lines
FROM parsed WHERE len(f) >= 4 GROUP BY 1
