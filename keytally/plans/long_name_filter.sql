-- Learners whose name is longer than 2 UTF-16 code units, columns unchanged.
SELECT id, name, addr, age FROM learners
WHERE length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 2
