-- Sales totals strictly inside 2015-01-01..2015-12-31 and the year before.
WITH s AS (
  SELECT sales, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS d
  FROM sale_records)
SELECT CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2015-01-01' AND d < DATE '2015-12-31'), 0) AS DOUBLE) AS cur,
       CAST(coalesce(sum(sales) FILTER (WHERE d > DATE '2014-01-01' AND d < DATE '2014-12-31'), 0) AS DOUBLE) AS prev
FROM s
