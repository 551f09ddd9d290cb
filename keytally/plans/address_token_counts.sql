-- Occurrences and distinct learners per lower-case address token.
WITH t AS (
  SELECT id, lower(addr) AS a, regexp_replace(lower(addr), '[ \t\n\x0B\f\r]+$', '') AS s FROM learners),
k AS (
  SELECT id, CASE WHEN a IS NULL THEN NULL WHEN a = '' THEN ['']::VARCHAR[] WHEN s = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS tokens
  FROM t),
e AS (SELECT id, unnest(tokens) AS token FROM k)
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS learners FROM e GROUP BY token
