-- Per valid sale date: sum of sales and row count.
WITH s AS (
  SELECT sales, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS sale_date
  FROM sale_records)
SELECT sale_date, sum(sales) AS total, count(*) AS n FROM s WHERE sale_date IS NOT NULL GROUP BY sale_date
