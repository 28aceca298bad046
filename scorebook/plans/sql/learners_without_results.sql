-- Learners with no stored result.
SELECT l.learner_id, l.learner_code, l.learner_name FROM learners l
WHERE NOT EXISTS (SELECT 1 FROM assessment_results r WHERE r.learner_id = l.learner_id)
