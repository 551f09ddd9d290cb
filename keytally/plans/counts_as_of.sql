-- For each record, the line with the largest line_id that had landed when it was loaded.
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, file_name, landed_at, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
records AS (
  SELECT *, row_number() OVER () AS r, coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS c
  FROM activity_records),
matched AS (
  SELECT any_value(r.rec_id) AS rec_id, any_value(r.c) AS cnt, max(g.line_id) AS line_id, arg_max(g.n, g.line_id) AS line_cnt
  FROM records r LEFT JOIN good g
    ON g.city_id = r.city_id AND g.user_id = r.user_id AND g.landed_at <= r.loaded_at
  GROUP BY r.r)
SELECT rec_id, line_id, cnt, line_cnt, cnt < line_cnt AS stale FROM matched
