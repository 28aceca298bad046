-- Stored results whose pass flag disagrees with the stored score against the pass mark.
SELECT r.result_id, r.assessment_id, r.learner_id, r.score, a.pass_score, r.passed
FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
WHERE r.passed <> (r.score >= a.pass_score)
