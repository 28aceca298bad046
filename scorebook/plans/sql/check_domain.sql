-- Values outside the declared lengths, DECIMAL(5,2) range and ISO date form, zero counts included.
SELECT 'learning_modules' AS table_name, 'module_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(module_code) > 20)::BIGINT AS violations FROM learning_modules
UNION ALL
SELECT 'learning_modules' AS table_name, 'module_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(module_name) > 100)::BIGINT AS violations FROM learning_modules
UNION ALL
SELECT 'learning_modules' AS table_name, 'topic_area' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(topic_area) > 100)::BIGINT AS violations FROM learning_modules
UNION ALL
SELECT 'learners' AS table_name, 'learner_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(learner_code) > 20)::BIGINT AS violations FROM learners
UNION ALL
SELECT 'learners' AS table_name, 'learner_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(learner_name) > 100)::BIGINT AS violations FROM learners
UNION ALL
SELECT 'assessments' AS table_name, 'assessment_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(assessment_name) > 100)::BIGINT AS violations FROM assessments
UNION ALL
SELECT 'assessments', 'max_score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(max_score, 2)) > 999.99)::BIGINT FROM assessments
UNION ALL
SELECT 'assessments', 'pass_score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(pass_score, 2)) > 999.99)::BIGINT FROM assessments
UNION ALL
SELECT 'assessment_results', 'score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(score, 2)) > 999.99)::BIGINT FROM assessment_results
UNION ALL
SELECT 'staged_modules' AS table_name, 'module_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(module_code) > 20)::BIGINT AS violations FROM staged_modules
UNION ALL
SELECT 'staged_modules' AS table_name, 'module_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(module_name) > 100)::BIGINT AS violations FROM staged_modules
UNION ALL
SELECT 'staged_modules' AS table_name, 'topic_area' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(topic_area) > 100)::BIGINT AS violations FROM staged_modules
UNION ALL
SELECT 'staged_learners' AS table_name, 'learner_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(learner_code) > 20)::BIGINT AS violations FROM staged_learners
UNION ALL
SELECT 'staged_learners' AS table_name, 'learner_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(learner_name) > 100)::BIGINT AS violations FROM staged_learners
UNION ALL
SELECT 'staged_assessments' AS table_name, 'module_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(module_code) > 20)::BIGINT AS violations FROM staged_assessments
UNION ALL
SELECT 'staged_assessments' AS table_name, 'assessment_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(assessment_name) > 100)::BIGINT AS violations FROM staged_assessments
UNION ALL
SELECT 'staged_assessments', 'max_score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(max_score, 2)) > 999.99)::BIGINT FROM staged_assessments
UNION ALL
SELECT 'staged_assessments', 'pass_score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(pass_score, 2)) > 999.99)::BIGINT FROM staged_assessments
UNION ALL
SELECT 'staged_results' AS table_name, 'assessment_name' AS column_name, 'max_length_100' AS rule, COUNT(*) FILTER (WHERE length(assessment_name) > 100)::BIGINT AS violations FROM staged_results
UNION ALL
SELECT 'staged_results' AS table_name, 'learner_code' AS column_name, 'max_length_20' AS rule, COUNT(*) FILTER (WHERE length(learner_code) > 20)::BIGINT AS violations FROM staged_results
UNION ALL
SELECT 'staged_results', 'score', 'decimal_5_2', COUNT(*) FILTER (WHERE abs(round(score, 2)) > 999.99)::BIGINT FROM staged_results
UNION ALL
SELECT 'staged_assessments', 'assessment_date', 'iso_date', COUNT(*) FILTER (WHERE assessment_date IS NOT NULL AND (NOT regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(assessment_date, '%Y-%m-%d') IS NULL))::BIGINT FROM staged_assessments
