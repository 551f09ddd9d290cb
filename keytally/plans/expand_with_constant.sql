-- Per city two rows: the constant 70 and the sum of users' latest counts.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records),
totals AS (
  SELECT city_id, CAST(sum(v) AS BIGINT) AS cnt
  FROM (SELECT city_id, user_id, arg_max(n, rec_id) AS v FROM rec GROUP BY city_id, user_id)
  GROUP BY city_id)
SELECT city_id, cnt FROM totals UNION ALL SELECT city_id, CAST(70 AS BIGINT) FROM totals
