-- Sales rows whose date text is NULL or not a readable date.
SELECT id, sale_date FROM sale_records
WHERE TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) IS NULL
