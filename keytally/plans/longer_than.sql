-- Whether the name has more than 2 UTF-16 code units.
SELECT id, length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 2 AS is_long
FROM learners
