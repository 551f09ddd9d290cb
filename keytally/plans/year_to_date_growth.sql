-- Sales on 1 January to 29 February 2016 against 1 January to 1 March 2015.
WITH s AS (
  SELECT sales, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS d
  FROM sale_records),
t AS (
  SELECT CAST(coalesce(sum(sales) FILTER (WHERE d BETWEEN DATE '2016-01-01' AND DATE '2016-02-29'), 0) AS DOUBLE) AS cur,
         CAST(coalesce(sum(sales) FILTER (WHERE d BETWEEN DATE '2015-01-01' AND DATE '2015-03-01'), 0) AS DOUBLE) AS prev
  FROM s)
SELECT cur, prev, CASE WHEN prev = 0 THEN 0.0 ELSE (cur - prev) / prev * 100 END AS growth FROM t
