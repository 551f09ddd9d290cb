-- Periods in which a line was the one with the largest line_id landed so far.
WITH parsed AS (
  SELECT line_id, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, landed_at, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, landed_at, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4)
SELECT city_id, user_id, landed_at AS valid_from,
       (SELECT min(h.landed_at) FROM good h WHERE h.city_id = g.city_id AND h.user_id = g.user_id
        AND h.line_id > g.line_id) AS valid_to, line_id, CAST(n AS INTEGER) AS cnt
FROM good g
WHERE NOT EXISTS (SELECT 1 FROM good h WHERE h.city_id = g.city_id AND h.user_id = g.user_id
                  AND h.line_id > g.line_id AND h.landed_at <= g.landed_at)
