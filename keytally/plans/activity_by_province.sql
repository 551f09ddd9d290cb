-- Per province (first address token): learners, learners with activity, and the sum
-- of their users' latest counts over cities.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records),
latest AS (SELECT city_id, user_id, arg_max(n, rec_id) AS v FROM rec GROUP BY city_id, user_id),
per_user AS (SELECT user_id, sum(v) AS total, count(*) AS cities FROM latest GROUP BY user_id),
t AS (
  SELECT id, lower(addr) AS a, regexp_replace(lower(addr), '[ \t\n\x0B\f\r]+$', '') AS s FROM learners),
k AS (
  SELECT id, CASE WHEN a IS NULL THEN NULL WHEN a = '' THEN ['']::VARCHAR[] WHEN s = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS tokens
  FROM t)
SELECT k.tokens[1] AS province, count(*) AS learners,
       count(*) FILTER (WHERE coalesce(p.cities, 0) > 0) AS active,
       CAST(sum(coalesce(p.total, 0)) AS BIGINT) AS total
FROM k LEFT JOIN per_user p ON p.user_id = CAST(k.id AS VARCHAR)
GROUP BY 1
