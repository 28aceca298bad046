-- Quarantine of staged_assessments rows with one reason per fault and the staged rows carrying it.
WITH r AS (SELECT * FROM staged_assessments),
x AS (
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'missing_module_code' AS reason FROM r WHERE module_code IS NULL
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'missing_name' AS reason FROM r WHERE assessment_name IS NULL
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'missing_date' AS reason FROM r WHERE assessment_date IS NULL
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'missing_max_score' AS reason FROM r WHERE max_score IS NULL
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'missing_pass_score' AS reason FROM r WHERE pass_score IS NULL
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'name_too_long' AS reason FROM r WHERE length(assessment_name) > 100
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'invalid_date' AS reason FROM r WHERE assessment_date IS NOT NULL AND (NOT regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(assessment_date, '%Y-%m-%d') IS NULL)
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'max_score_out_of_range' AS reason FROM r WHERE abs(round(max_score, 2)) > 999.99
UNION ALL
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, 'pass_score_out_of_range' AS reason FROM r WHERE abs(round(pass_score, 2)) > 999.99)
SELECT batch_id, module_code, assessment_name, assessment_date, max_score, pass_score, reason, COUNT(*)::BIGINT AS row_count FROM x GROUP BY ALL
