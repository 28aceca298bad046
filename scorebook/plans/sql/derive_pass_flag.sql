-- Resolved results with the stored score and the flag from the unrounded staged score.
SELECT a.assessment_id, l.learner_id, s.score AS staged_score,
       CASE WHEN abs(round(s.score, 2)) <= 999.99 THEN CAST(round(s.score, 2) AS DECIMAL(5,2)) END AS score,
       s.score >= a.pass_score AS passed, s.batch_id
FROM staged_results s
JOIN assessments a ON a.assessment_name = s.assessment_name
JOIN learners l ON l.learner_code = s.learner_code
WHERE s.score IS NOT NULL
