-- Distinct cities and well-formed lines per user id.
WITH parsed AS (
  SELECT CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b FROM activity_lines))
SELECT f[3] AS user_id, count(DISTINCT f[1]) AS cities, count(*) AS lines
FROM parsed WHERE len(f) >= 4 GROUP BY 1
