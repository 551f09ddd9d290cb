-- Learners per UTF-16 name length.
SELECT CAST(length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len,
       count(*) AS learners
FROM learners GROUP BY 1
