-- Re-sent staged results whose rounded score differs from the stored score of the pair.
SELECT a.assessment_id, l.learner_id, MAX(r.score) AS stored_score, s.score AS staged_score,
       MIN(s.batch_id) AS first_batch_id, COUNT(*)::BIGINT AS row_count
FROM staged_results s
JOIN assessments a ON a.assessment_name = s.assessment_name
JOIN learners l ON l.learner_code = s.learner_code
JOIN assessment_results r ON r.assessment_id = a.assessment_id AND r.learner_id = l.learner_id
WHERE s.score IS NOT NULL AND round(s.score, 2) <> r.score
GROUP BY a.assessment_id, l.learner_id, s.score
