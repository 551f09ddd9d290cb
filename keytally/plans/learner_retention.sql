-- Per starting month and months since then: active users and their share of the starters.
WITH parsed AS (
  SELECT file_name,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT file_name, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines)),
active AS (
  SELECT DISTINCT f[3] AS user_id,
         date_trunc('month', TRY_CAST(regexp_extract(file_name, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') AS DATE)) AS month
  FROM parsed WHERE len(f) >= 4),
starts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS starters FROM starts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS users, count(*) / any_value(starters) AS share
FROM active JOIN starts USING (user_id) JOIN sizes USING (cohort)
WHERE month IS NOT NULL GROUP BY 1, 2
