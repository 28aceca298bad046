-- Business-key values on two or more rows.
SELECT 'learning_modules' AS table_name, 'module_code' AS column_name, module_code AS key_value, COUNT(*)::BIGINT AS row_count FROM learning_modules WHERE module_code IS NOT NULL GROUP BY module_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'learners' AS table_name, 'learner_code' AS column_name, learner_code AS key_value, COUNT(*)::BIGINT AS row_count FROM learners WHERE learner_code IS NOT NULL GROUP BY learner_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'assessments' AS table_name, 'assessment_name' AS column_name, assessment_name AS key_value, COUNT(*)::BIGINT AS row_count FROM assessments WHERE assessment_name IS NOT NULL GROUP BY assessment_name HAVING COUNT(*) > 1
