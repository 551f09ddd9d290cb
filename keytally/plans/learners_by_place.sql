-- Learners per first and second address token.
WITH t AS (
  SELECT id, lower(addr) AS a, regexp_replace(lower(addr), '[ \t\n\x0B\f\r]+$', '') AS s FROM learners),
k AS (
  SELECT id, CASE WHEN a IS NULL THEN NULL WHEN a = '' THEN ['']::VARCHAR[] WHEN s = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS tokens
  FROM t)
SELECT tokens[1] AS place1, tokens[2] AS place2, count(*) AS learners FROM k GROUP BY 1, 2
