-- Per region code: refunds (negative sales) in the 2015 range and the year before.
WITH s AS (
  SELECT state, sales, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS d
  FROM sale_records)
SELECT state,
       count(*) FILTER (WHERE d > DATE '2015-01-01' AND d < DATE '2015-12-31' AND sales < 0) AS cur_refunds,
       CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2015-01-01' AND d < DATE '2015-12-31' AND sales < 0), 0) AS DOUBLE) AS cur_refund_total,
       count(*) FILTER (WHERE d > DATE '2014-01-01' AND d < DATE '2014-12-31' AND sales < 0) AS prev_refunds,
       CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2014-01-01' AND d < DATE '2014-12-31' AND sales < 0), 0) AS DOUBLE) AS prev_refund_total
FROM s GROUP BY state
