-- Staged results with stored assessment and learner ids (fan-out kept), unresolved rows dropped.
SELECT a.assessment_id, l.learner_id, a.pass_score, s.score, s.batch_id, s.received_at
FROM staged_results s
JOIN assessments a ON a.assessment_name = s.assessment_name
JOIN learners l ON l.learner_code = s.learner_code
