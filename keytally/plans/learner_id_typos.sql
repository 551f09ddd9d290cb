-- Unregistered user ids and the learners whose id is one edit away.
WITH ids AS (SELECT DISTINCT id, CAST(id AS VARCHAR) AS number FROM learners),
used AS (SELECT user_id, count(*) AS records FROM activity_records WHERE user_id IS NOT NULL GROUP BY user_id),
pairs AS (
  SELECT u.user_id, i.id AS learner_id, u.records
  FROM used u JOIN ids i ON levenshtein(u.user_id, i.number) = 1
  WHERE u.user_id NOT IN (SELECT number FROM ids))
SELECT user_id, learner_id, count(*) OVER (PARTITION BY user_id) AS candidates, records FROM pairs
