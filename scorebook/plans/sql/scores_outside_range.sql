-- Stored results scored below zero or above the assessment's maximum.
SELECT r.result_id, r.assessment_id, r.learner_id, r.score, a.max_score,
       CASE WHEN r.score < 0 THEN 'below_zero' ELSE 'above_max' END AS side
FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
WHERE r.score < 0 OR r.score > a.max_score
