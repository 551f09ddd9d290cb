-- Sales totals for every subset of seller, region and month.
WITH s AS (
  SELECT name, state, sales, CAST(date_trunc('month', TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE)) AS DATE) AS month
  FROM sale_records)
SELECT name, state, month, grouping(name) = 0 AS by_name, grouping(state) = 0 AS by_state,
       grouping(month) = 0 AS by_month, coalesce(sum(sales), 0.0) AS total, count(*) AS n
FROM s GROUP BY CUBE (name, state, month)
