-- (name, code) pairs delivered more than once within one batch.
SELECT batch_id, assessment_name, learner_code, COUNT(*)::BIGINT AS row_count,
       COUNT(DISTINCT score)::BIGINT AS score_count, COUNT(DISTINCT score) > 1 AS conflicting
FROM staged_results
WHERE assessment_name IS NOT NULL AND learner_code IS NOT NULL
GROUP BY batch_id, assessment_name, learner_code HAVING COUNT(*) >= 2
