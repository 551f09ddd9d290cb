-- The four text fields of every well-formed collector line.
WITH parsed AS (
  SELECT line_id,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT line_id, f[1] AS city_id, f[2] AS school_id, f[3] AS user_id, f[4] AS cnt
FROM parsed WHERE len(f) >= 4
