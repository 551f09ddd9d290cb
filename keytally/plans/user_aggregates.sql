-- Per city the sum of users' latest counts, plus one row of 2015 year-on-year growth.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records),
per_city AS (
  SELECT city_id, CAST(sum(v) AS DOUBLE) AS value
  FROM (SELECT city_id, user_id, arg_max(n, rec_id) AS v FROM rec GROUP BY city_id, user_id)
  GROUP BY city_id),
s AS (
  SELECT sales, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS d
  FROM sale_records),
p AS (
  SELECT CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2015-01-01' AND d < DATE '2015-12-31'), 0) AS DOUBLE) AS cur,
         CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2014-01-01' AND d < DATE '2014-12-31'), 0) AS DOUBLE) AS prev
  FROM s)
SELECT 'latest_count_sum' AS aggregate, city_id AS group_key, value FROM per_city
UNION ALL
SELECT 'year_on_year_growth', NULL, CASE WHEN prev = 0 THEN 0.0 ELSE (cur - prev) / prev * 100 END FROM p
