-- Java hash values shared by two or more distinct city ids.
WITH hashed AS (
  SELECT city_id, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS h
  FROM (SELECT city_id, CASE WHEN city_id IS NULL THEN NULL WHEN city_id = '' THEN 0 ELSE list_reduce(list_prepend(CAST(0 AS BIGINT),
          flatten(list_transform(string_split(city_id, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]::BIGINT[]
                 ELSE [unicode(c)]::BIGINT[] END))),
          lambda a, x: (a * 31 + x) % 4294967296) END AS u
        FROM (SELECT DISTINCT city_id FROM activity_records WHERE city_id IS NOT NULL)))
SELECT h, list_sort(list(city_id)) AS cities, CAST(count(*) AS INTEGER) AS n
FROM hashed GROUP BY h HAVING count(*) >= 2
