-- Plain per-city sums numbered by Java hash of the city, sum descending, city.
WITH sums AS (
  SELECT city_id,
         CAST(sum(coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0)) AS BIGINT) AS cnt
  FROM activity_records GROUP BY city_id),
hashed AS (
  SELECT *, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h
  FROM (SELECT *, CASE WHEN city_id IS NULL THEN NULL WHEN city_id = '' THEN 0 ELSE list_reduce(list_prepend(CAST(0 AS BIGINT),
          flatten(list_transform(string_split(city_id, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]::BIGINT[]
                 ELSE [unicode(c)]::BIGINT[] END))),
          lambda a, x: (a * 31 + x) % 4294967296) END AS u
        FROM sums))
SELECT CAST(row_number() OVER (ORDER BY h NULLS FIRST, cnt DESC, city_id NULLS FIRST) AS INTEGER) AS pos,
       city_id, cnt
FROM hashed
