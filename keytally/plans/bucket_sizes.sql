-- Records and distinct cities in each of two Java-hash buckets, empty buckets too.
WITH hashed AS (
  SELECT city_id, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h
  FROM (SELECT city_id, CASE WHEN city_id IS NULL THEN NULL WHEN city_id = '' THEN 0 ELSE list_reduce(list_prepend(CAST(0 AS BIGINT),
          flatten(list_transform(string_split(city_id, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]::BIGINT[]
                 ELSE [unicode(c)]::BIGINT[] END))),
          lambda a, x: (a * 31 + x) % 4294967296) END AS u
        FROM activity_records)),
bucketed AS (SELECT city_id, CAST(coalesce(((h % 2) + 2) % 2, 0) AS INTEGER) AS bucket FROM hashed),
domain AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(2))
SELECT d.bucket, CAST(count(b.bucket) AS BIGINT) AS records,
       CAST(count(DISTINCT coalesce(b.city_id, chr(0) || 'null')) FILTER (WHERE b.bucket IS NOT NULL) AS BIGINT) AS cities
FROM domain d LEFT JOIN bucketed b ON b.bucket = d.bucket GROUP BY d.bucket
