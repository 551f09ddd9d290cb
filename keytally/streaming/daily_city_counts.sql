-- Well-formed collector lines per file day (first yyyy-MM-dd in the file name) and city.
WITH parsed AS (
  SELECT file_name, CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT file_name, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b FROM activity_lines))
SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
       f[1] AS city_id, count(*) AS lines
FROM parsed WHERE len(f) >= 4 GROUP BY 1, 2
