-- Name and UTF-16 name length of learners whose name is longer than 2 units.
WITH t AS (
  SELECT name, CAST(length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len
  FROM learners)
SELECT name, name_len FROM t WHERE name_len > 2
