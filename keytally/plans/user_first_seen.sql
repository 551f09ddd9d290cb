-- Per (city, user): first well-formed line id, the day it landed, and all its lines.
WITH parsed AS (
  SELECT line_id, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, landed_at, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT f[1] AS city_id, f[3] AS user_id, min(line_id) AS first_line_id,
       CAST(arg_min(landed_at, line_id) AS DATE) AS first_landed, count(*) AS lines
FROM parsed WHERE len(f) >= 4 GROUP BY 1, 2
