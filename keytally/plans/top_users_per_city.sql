-- Per city the three users with the largest latest count, ties by user id.
WITH rec AS (
  SELECT rec_id, city_id, user_id,
         coalesce(TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0) AS n
  FROM activity_records WHERE user_id IS NOT NULL),
latest AS (SELECT city_id, user_id, arg_max(n, rec_id) AS cnt FROM rec GROUP BY city_id, user_id)
SELECT city_id, CAST(rnk AS INTEGER) AS rnk, user_id, CAST(cnt AS INTEGER) AS cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY cnt DESC, user_id) AS rnk FROM latest)
WHERE rnk <= 3
