-- Typed activity rows: one per well-formed collector line, count NULL when unreadable.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT line_id, file_name, landed_at, f[1] AS city_id, f[2] AS school_id, f[3] AS user_id,
       f[4] AS cnt_text,
       TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS cnt
FROM parsed WHERE len(f) >= 4
