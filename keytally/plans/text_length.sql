-- Name length in UTF-16 code units.
SELECT id, CAST(length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len
FROM learners
