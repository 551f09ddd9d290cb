-- Sales dated strictly between 2015-01-01 and 2015-12-31.
WITH s AS (
  SELECT id, TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS sale_date
  FROM sale_records)
SELECT id, sale_date FROM s WHERE sale_date > DATE '2015-01-01' AND sale_date < DATE '2015-12-31'
