-- Row counts of the four published reports on the given mart.
WITH k AS (SELECT m.module_code, m.module_name FROM assessment_results r
           JOIN assessments a ON r.assessment_id = a.assessment_id
           JOIN learning_modules m ON a.module_id = m.module_id GROUP BY 1, 2)
SELECT 'results_overview' AS table_name,
       (SELECT COUNT(*) FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
        JOIN learning_modules m ON a.module_id = m.module_id
        JOIN learners l ON r.learner_id = l.learner_id)::BIGINT AS row_count
UNION ALL SELECT 'module_kpis', (SELECT COUNT(*) FROM k)::BIGINT
UNION ALL SELECT 'learner_performance',
       (SELECT COUNT(DISTINCT l.learner_id) FROM assessment_results r JOIN learners l ON r.learner_id = l.learner_id)::BIGINT
UNION ALL SELECT 'module_target_status', (SELECT COUNT(*) FROM k)::BIGINT
