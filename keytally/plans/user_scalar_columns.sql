-- UTF-16 name length, long-name flag and address tokens per learner.
WITH t AS (
  SELECT id, name, lower(addr) AS a, regexp_replace(lower(addr), '[ \t\n\x0B\f\r]+$', '') AS s,
         CAST(length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len
  FROM learners)
SELECT id, name_len, name_len > 2 AS is_long,
       CASE WHEN a IS NULL THEN NULL WHEN a = '' THEN ['']::VARCHAR[] WHEN s = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS addr_parts
FROM t
