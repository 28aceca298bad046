-- Rows breaking each declared mart constraint, per table and check, zero counts included.
SELECT 'learning_modules' AS table_name, 'primary_key' AS check_name, (SELECT COALESCE(SUM(n), 0) FROM (SELECT module_id, COUNT(*) AS n FROM learning_modules GROUP BY module_id) g WHERE n > 1 OR module_id IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'learning_modules', 'not_null', COUNT(*) FILTER (WHERE module_id IS NULL OR module_code IS NULL OR module_name IS NULL OR topic_area IS NULL)::BIGINT FROM learning_modules
UNION ALL
SELECT 'learning_modules', 'length', COUNT(*) FILTER (WHERE length(module_code) > 20 OR length(module_name) > 100 OR length(topic_area) > 100)::BIGINT FROM learning_modules
UNION ALL
SELECT 'learners' AS table_name, 'primary_key' AS check_name, (SELECT COALESCE(SUM(n), 0) FROM (SELECT learner_id, COUNT(*) AS n FROM learners GROUP BY learner_id) g WHERE n > 1 OR learner_id IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'learners', 'not_null', COUNT(*) FILTER (WHERE learner_id IS NULL OR learner_code IS NULL OR learner_name IS NULL)::BIGINT FROM learners
UNION ALL
SELECT 'learners', 'length', COUNT(*) FILTER (WHERE length(learner_code) > 20 OR length(learner_name) > 100)::BIGINT FROM learners
UNION ALL
SELECT 'assessments' AS table_name, 'primary_key' AS check_name, (SELECT COALESCE(SUM(n), 0) FROM (SELECT assessment_id, COUNT(*) AS n FROM assessments GROUP BY assessment_id) g WHERE n > 1 OR assessment_id IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'assessments', 'not_null', COUNT(*) FILTER (WHERE assessment_id IS NULL OR module_id IS NULL OR assessment_name IS NULL OR assessment_date IS NULL OR max_score IS NULL OR pass_score IS NULL)::BIGINT FROM assessments
UNION ALL
SELECT 'assessments', 'length', COUNT(*) FILTER (WHERE length(assessment_name) > 100)::BIGINT FROM assessments
UNION ALL
SELECT 'assessments', 'decimal_range', COUNT(*) FILTER (WHERE abs(round(max_score, 2)) > 999.99 OR abs(round(pass_score, 2)) > 999.99)::BIGINT FROM assessments
UNION ALL
SELECT 'assessment_results' AS table_name, 'primary_key' AS check_name, (SELECT COALESCE(SUM(n), 0) FROM (SELECT result_id, COUNT(*) AS n FROM assessment_results GROUP BY result_id) g WHERE n > 1 OR result_id IS NULL)::BIGINT AS violations
UNION ALL
SELECT 'assessment_results', 'not_null', COUNT(*) FILTER (WHERE result_id IS NULL OR assessment_id IS NULL OR learner_id IS NULL OR score IS NULL OR passed IS NULL)::BIGINT FROM assessment_results
UNION ALL
SELECT 'assessment_results', 'length', COUNT(*) FILTER (WHERE false)::BIGINT FROM assessment_results
UNION ALL
SELECT 'assessment_results', 'decimal_range', COUNT(*) FILTER (WHERE abs(round(score, 2)) > 999.99)::BIGINT FROM assessment_results
UNION ALL
SELECT 'learning_modules', 'unique_code', (SELECT COALESCE(SUM(n), 0) FROM (SELECT module_code, COUNT(*) AS n FROM learning_modules WHERE module_code IS NOT NULL GROUP BY module_code) g WHERE n > 1)::BIGINT
UNION ALL
SELECT 'learners', 'unique_code', (SELECT COALESCE(SUM(n), 0) FROM (SELECT learner_code, COUNT(*) AS n FROM learners WHERE learner_code IS NOT NULL GROUP BY learner_code) g WHERE n > 1)::BIGINT
UNION ALL
SELECT 'assessments', 'module_fk', (SELECT COUNT(*) FROM assessments a WHERE a.module_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learning_modules m WHERE m.module_id = a.module_id))::BIGINT
UNION ALL
SELECT 'assessment_results', 'unique_pair', (SELECT COALESCE(SUM(n), 0) FROM (SELECT assessment_id, learner_id, COUNT(*) AS n FROM assessment_results WHERE assessment_id IS NOT NULL AND learner_id IS NOT NULL GROUP BY 1, 2) g WHERE n > 1)::BIGINT
UNION ALL
SELECT 'assessment_results', 'assessment_fk', (SELECT COUNT(*) FROM assessment_results r WHERE r.assessment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM assessments a WHERE a.assessment_id = r.assessment_id))::BIGINT
UNION ALL
SELECT 'assessment_results', 'learner_fk', (SELECT COUNT(*) FROM assessment_results r WHERE r.learner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM learners l WHERE l.learner_id = r.learner_id))::BIGINT
