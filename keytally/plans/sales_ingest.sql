-- Distinct sales with a readable date; region codes trimmed and in upper case.
SELECT id, name, sales, discount, upper(trim(state, E' \t\n\x0B\f\r')) AS state,
       TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) AS sale_date
FROM (SELECT DISTINCT id, name, sales, discount, state, sale_date FROM sale_records)
WHERE TRY_CAST(regexp_extract(sale_date, '(?s)^[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|[ \t\n\x0B\f\r]*)$', 1) AS DATE) IS NOT NULL
