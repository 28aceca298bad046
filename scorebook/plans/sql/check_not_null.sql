-- Null values per required column of every mart and staged table, zero counts included.
SELECT 'learning_modules' AS table_name, 'module_id' AS column_name, COUNT(*) FILTER (WHERE module_id IS NULL)::BIGINT AS null_rows FROM learning_modules
UNION ALL
SELECT 'learning_modules' AS table_name, 'module_code' AS column_name, COUNT(*) FILTER (WHERE module_code IS NULL)::BIGINT AS null_rows FROM learning_modules
UNION ALL
SELECT 'learning_modules' AS table_name, 'module_name' AS column_name, COUNT(*) FILTER (WHERE module_name IS NULL)::BIGINT AS null_rows FROM learning_modules
UNION ALL
SELECT 'learning_modules' AS table_name, 'topic_area' AS column_name, COUNT(*) FILTER (WHERE topic_area IS NULL)::BIGINT AS null_rows FROM learning_modules
UNION ALL
SELECT 'learners' AS table_name, 'learner_id' AS column_name, COUNT(*) FILTER (WHERE learner_id IS NULL)::BIGINT AS null_rows FROM learners
UNION ALL
SELECT 'learners' AS table_name, 'learner_code' AS column_name, COUNT(*) FILTER (WHERE learner_code IS NULL)::BIGINT AS null_rows FROM learners
UNION ALL
SELECT 'learners' AS table_name, 'learner_name' AS column_name, COUNT(*) FILTER (WHERE learner_name IS NULL)::BIGINT AS null_rows FROM learners
UNION ALL
SELECT 'assessments' AS table_name, 'assessment_id' AS column_name, COUNT(*) FILTER (WHERE assessment_id IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'module_id' AS column_name, COUNT(*) FILTER (WHERE module_id IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'assessment_name' AS column_name, COUNT(*) FILTER (WHERE assessment_name IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'assessment_date' AS column_name, COUNT(*) FILTER (WHERE assessment_date IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'max_score' AS column_name, COUNT(*) FILTER (WHERE max_score IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'pass_score' AS column_name, COUNT(*) FILTER (WHERE pass_score IS NULL)::BIGINT AS null_rows FROM assessments
UNION ALL
SELECT 'assessment_results' AS table_name, 'result_id' AS column_name, COUNT(*) FILTER (WHERE result_id IS NULL)::BIGINT AS null_rows FROM assessment_results
UNION ALL
SELECT 'assessment_results' AS table_name, 'assessment_id' AS column_name, COUNT(*) FILTER (WHERE assessment_id IS NULL)::BIGINT AS null_rows FROM assessment_results
UNION ALL
SELECT 'assessment_results' AS table_name, 'learner_id' AS column_name, COUNT(*) FILTER (WHERE learner_id IS NULL)::BIGINT AS null_rows FROM assessment_results
UNION ALL
SELECT 'assessment_results' AS table_name, 'score' AS column_name, COUNT(*) FILTER (WHERE score IS NULL)::BIGINT AS null_rows FROM assessment_results
UNION ALL
SELECT 'assessment_results' AS table_name, 'passed' AS column_name, COUNT(*) FILTER (WHERE passed IS NULL)::BIGINT AS null_rows FROM assessment_results
UNION ALL
SELECT 'staged_modules' AS table_name, 'module_code' AS column_name, COUNT(*) FILTER (WHERE module_code IS NULL)::BIGINT AS null_rows FROM staged_modules
UNION ALL
SELECT 'staged_modules' AS table_name, 'module_name' AS column_name, COUNT(*) FILTER (WHERE module_name IS NULL)::BIGINT AS null_rows FROM staged_modules
UNION ALL
SELECT 'staged_modules' AS table_name, 'topic_area' AS column_name, COUNT(*) FILTER (WHERE topic_area IS NULL)::BIGINT AS null_rows FROM staged_modules
UNION ALL
SELECT 'staged_learners' AS table_name, 'learner_code' AS column_name, COUNT(*) FILTER (WHERE learner_code IS NULL)::BIGINT AS null_rows FROM staged_learners
UNION ALL
SELECT 'staged_learners' AS table_name, 'learner_name' AS column_name, COUNT(*) FILTER (WHERE learner_name IS NULL)::BIGINT AS null_rows FROM staged_learners
UNION ALL
SELECT 'staged_assessments' AS table_name, 'module_code' AS column_name, COUNT(*) FILTER (WHERE module_code IS NULL)::BIGINT AS null_rows FROM staged_assessments
UNION ALL
SELECT 'staged_assessments' AS table_name, 'assessment_name' AS column_name, COUNT(*) FILTER (WHERE assessment_name IS NULL)::BIGINT AS null_rows FROM staged_assessments
UNION ALL
SELECT 'staged_assessments' AS table_name, 'assessment_date' AS column_name, COUNT(*) FILTER (WHERE assessment_date IS NULL)::BIGINT AS null_rows FROM staged_assessments
UNION ALL
SELECT 'staged_assessments' AS table_name, 'max_score' AS column_name, COUNT(*) FILTER (WHERE max_score IS NULL)::BIGINT AS null_rows FROM staged_assessments
UNION ALL
SELECT 'staged_assessments' AS table_name, 'pass_score' AS column_name, COUNT(*) FILTER (WHERE pass_score IS NULL)::BIGINT AS null_rows FROM staged_assessments
UNION ALL
SELECT 'staged_results' AS table_name, 'assessment_name' AS column_name, COUNT(*) FILTER (WHERE assessment_name IS NULL)::BIGINT AS null_rows FROM staged_results
UNION ALL
SELECT 'staged_results' AS table_name, 'learner_code' AS column_name, COUNT(*) FILTER (WHERE learner_code IS NULL)::BIGINT AS null_rows FROM staged_results
UNION ALL
SELECT 'staged_results' AS table_name, 'score' AS column_name, COUNT(*) FILTER (WHERE score IS NULL)::BIGINT AS null_rows FROM staged_results
