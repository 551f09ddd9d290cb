-- Per learner: name, sum of latest counts over cities, and cities with a match.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records),
latest AS (SELECT city_id, user_id, arg_max(n, rec_id) AS v FROM rec GROUP BY city_id, user_id),
per_user AS (SELECT user_id, sum(v) AS total, count(*) AS cities FROM latest GROUP BY user_id)
SELECT l.id, l.name, CAST(coalesce(p.total, 0) AS BIGINT) AS total, CAST(coalesce(p.cities, 0) AS BIGINT) AS cities
FROM learners l LEFT JOIN per_user p ON p.user_id = CAST(l.id AS VARCHAR)
