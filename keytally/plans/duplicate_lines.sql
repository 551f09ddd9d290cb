-- Line texts stored more than once.
SELECT line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM activity_lines GROUP BY line HAVING count(*) >= 2
