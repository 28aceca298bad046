-- Ids of the four mart tables that are null or on two or more rows.
SELECT 'learning_modules' AS table_name, module_id AS key_value, COUNT(*)::BIGINT AS row_count FROM learning_modules GROUP BY module_id HAVING COUNT(*) > 1 OR module_id IS NULL
UNION ALL
SELECT 'learners' AS table_name, learner_id AS key_value, COUNT(*)::BIGINT AS row_count FROM learners GROUP BY learner_id HAVING COUNT(*) > 1 OR learner_id IS NULL
UNION ALL
SELECT 'assessments' AS table_name, assessment_id AS key_value, COUNT(*)::BIGINT AS row_count FROM assessments GROUP BY assessment_id HAVING COUNT(*) > 1 OR assessment_id IS NULL
UNION ALL
SELECT 'assessment_results' AS table_name, result_id AS key_value, COUNT(*)::BIGINT AS row_count FROM assessment_results GROUP BY result_id HAVING COUNT(*) > 1 OR result_id IS NULL
