-- Each distinct valid sale date and the same day a year earlier (29 Feb -> 1 Mar).
WITH s AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS sale_date
  FROM sale_records)
SELECT sale_date, CAST(CAST(date_trunc('month', sale_date) - INTERVAL 1 YEAR AS DATE) + CAST(day(sale_date) - 1 AS INTEGER) AS DATE) AS prev_date
FROM s WHERE sale_date IS NOT NULL
