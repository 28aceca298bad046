-- (assessment, learner) pairs on two or more rows, stored and across all staged batches.
SELECT 'assessment_results' AS table_name, CAST(assessment_id AS VARCHAR) AS first_key,
       CAST(learner_id AS VARCHAR) AS second_key, COUNT(*)::BIGINT AS row_count, 1::BIGINT AS batch_count
FROM assessment_results WHERE assessment_id IS NOT NULL AND learner_id IS NOT NULL
GROUP BY assessment_id, learner_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'staged_results', assessment_name, learner_code, COUNT(*)::BIGINT, COUNT(DISTINCT batch_id)::BIGINT
FROM staged_results WHERE assessment_name IS NOT NULL AND learner_code IS NOT NULL
GROUP BY assessment_name, learner_code HAVING COUNT(*) > 1
