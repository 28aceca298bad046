-- Resolved staged results whose (assessment, learner) pair is not stored yet.
SELECT a.assessment_id, l.learner_id, s.score, s.batch_id
FROM staged_results s
JOIN assessments a ON a.assessment_name = s.assessment_name
JOIN learners l ON l.learner_code = s.learner_code
WHERE NOT EXISTS (SELECT 1 FROM assessment_results r
                  WHERE r.assessment_id = a.assessment_id AND r.learner_id = l.learner_id)
