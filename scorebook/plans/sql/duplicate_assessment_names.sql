-- Assessment names on two or more stored assessments.
SELECT a.assessment_name, COUNT(*)::BIGINT AS assessment_count, COUNT(DISTINCT a.module_id)::BIGINT AS module_count,
       MIN(a.assessment_date) AS first_date, MAX(a.assessment_date) AS last_date,
       string_agg(DISTINCT m.module_code, ',' ORDER BY m.module_code) AS module_codes
FROM assessments a LEFT JOIN learning_modules m ON a.module_id = m.module_id
WHERE a.assessment_name IS NOT NULL
GROUP BY a.assessment_name HAVING COUNT(*) >= 2
