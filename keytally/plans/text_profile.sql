-- Learners with address tokens and UTF-16 name length, names longer than 2 units.
WITH t AS (
  SELECT *, lower(addr) AS a, regexp_replace(lower(addr), '[ \t\n\x0B\f\r]+$', '') AS s,
         CAST(length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len
  FROM learners)
SELECT id, name, addr, age,
       CASE WHEN a IS NULL THEN NULL WHEN a = '' THEN ['']::VARCHAR[] WHEN s = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS addr_ex,
       name_len
FROM t WHERE name_len > 2
