-- Child key values with no parent row, ids and staged business keys.
SELECT 'assessments' AS child_table, 'module_id' AS child_column, CAST(c.module_id AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM assessments c WHERE c.module_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learning_modules p WHERE p.module_id = c.module_id) GROUP BY c.module_id
UNION ALL
SELECT 'assessment_results' AS child_table, 'assessment_id' AS child_column, CAST(c.assessment_id AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM assessment_results c WHERE c.assessment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM assessments p WHERE p.assessment_id = c.assessment_id) GROUP BY c.assessment_id
UNION ALL
SELECT 'assessment_results' AS child_table, 'learner_id' AS child_column, CAST(c.learner_id AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM assessment_results c WHERE c.learner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learners p WHERE p.learner_id = c.learner_id) GROUP BY c.learner_id
UNION ALL
SELECT 'staged_assessments' AS child_table, 'module_code' AS child_column, CAST(c.module_code AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM staged_assessments c WHERE c.module_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learning_modules p WHERE p.module_code = c.module_code) GROUP BY c.module_code
UNION ALL
SELECT 'staged_results' AS child_table, 'assessment_name' AS child_column, CAST(c.assessment_name AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM staged_results c WHERE c.assessment_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM assessments p WHERE p.assessment_name = c.assessment_name) GROUP BY c.assessment_name
UNION ALL
SELECT 'staged_results' AS child_table, 'learner_code' AS child_column, CAST(c.learner_code AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS row_count FROM staged_results c WHERE c.learner_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learners p WHERE p.learner_code = c.learner_code) GROUP BY c.learner_code
