-- User ids that are no learner's id, and the learner whose number their digits form.
WITH used AS (SELECT user_id, count(*) AS records FROM activity_records GROUP BY user_id),
ids AS (SELECT DISTINCT id, CAST(id AS VARCHAR) AS number FROM learners)
SELECT user_id, records, i.id AS learner_id
FROM used LEFT JOIN ids i
  ON i.number = regexp_replace(regexp_replace(user_id, '[^0-9]', '', 'g'), '^0+([0-9])', '\1')
WHERE user_id IS NULL OR user_id NOT IN (SELECT number FROM ids)
