-- Staged learner rows whose exact code is not stored; null codes are kept.
SELECT s.learner_code, s.learner_name, s.batch_id, s.received_at
FROM staged_learners s
WHERE NOT EXISTS (SELECT 1 FROM learners l WHERE l.learner_code = s.learner_code)
