-- Per city, the plain sum of counts over all well-formed collector lines.
WITH parsed AS (
  SELECT CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b FROM activity_lines))
SELECT f[1] AS city_id,
       CAST(sum(coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0)) AS BIGINT) AS cnt
FROM parsed WHERE len(f) >= 4 GROUP BY 1
