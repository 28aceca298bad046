-- Dense ids for new staged learner codes, in code order, after the largest stored id.
WITH fresh AS (
  SELECT DISTINCT learner_code FROM staged_learners s
  WHERE learner_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM learners l WHERE l.learner_code = s.learner_code))
SELECT learner_code,
       (ROW_NUMBER() OVER (ORDER BY learner_code) + (SELECT COALESCE(MAX(learner_id), 0) FROM learners))::BIGINT AS learner_id
FROM fresh
