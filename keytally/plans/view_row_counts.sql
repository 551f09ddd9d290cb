-- Rows in each registered view.
SELECT 'activity_records' AS view_name, count(*) AS row_count FROM activity_records
UNION ALL SELECT 'learners', count(*) FROM learners
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
