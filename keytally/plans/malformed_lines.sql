-- Collector lines with fewer than four fields, and how many they have.
WITH parsed AS (
  SELECT line_id, file_name, line,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT line_id, file_name, CAST(len(f) AS INTEGER) AS field_count, line
FROM parsed WHERE len(f) < 4
