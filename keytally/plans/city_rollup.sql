-- Ordered city rollup from collector lines: per city the sum of users' latest
-- counts and a constant 70 row, numbered by Java hash, count descending, city.
WITH parsed AS (
  SELECT line_id,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT line_id, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
good AS (
  SELECT line_id, f[1] AS city_id, f[3] AS user_id,
         coalesce(TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM parsed WHERE len(f) >= 4),
totals AS (
  SELECT city_id, CAST(sum(v) AS BIGINT) AS cnt
  FROM (SELECT city_id, user_id, arg_max(n, line_id) AS v FROM good GROUP BY 1, 2)
  GROUP BY 1),
expanded AS (
  SELECT city_id, cnt FROM totals UNION ALL SELECT city_id, CAST(70 AS BIGINT) FROM totals),
hashed AS (
  SELECT *, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h
  FROM (SELECT *, CASE WHEN city_id IS NULL THEN NULL WHEN city_id = '' THEN 0 ELSE list_reduce(list_prepend(CAST(0 AS BIGINT),
          flatten(list_transform(string_split(city_id, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]::BIGINT[]
                 ELSE [unicode(c)]::BIGINT[] END))),
          lambda a, x: (a * 31 + x) % 4294967296) END AS u
        FROM expanded))
SELECT CAST(row_number() OVER (ORDER BY h NULLS FIRST, cnt DESC, city_id NULLS FIRST) AS INTEGER) AS pos,
       city_id, cnt
FROM hashed
