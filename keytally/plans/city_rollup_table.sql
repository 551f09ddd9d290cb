-- Ordered city rollup from loaded records: latest-count totals and constant 70 rows.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records),
totals AS (
  SELECT city_id, CAST(sum(v) AS BIGINT) AS cnt
  FROM (SELECT city_id, user_id, arg_max(n, rec_id) AS v FROM rec GROUP BY city_id, user_id)
  GROUP BY city_id),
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
