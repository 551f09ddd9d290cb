-- Per collector file and landing time: lines, malformed lines, first and last id.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT file_name, landed_at, count(*) AS lines, count(*) FILTER (WHERE len(f) < 4) AS malformed,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM parsed GROUP BY file_name, landed_at
