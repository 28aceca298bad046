-- Quarantine of staged_modules rows with one reason per fault and the staged rows carrying it.
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, module_code) AS key_rows FROM staged_modules),
x AS (
SELECT batch_id, module_code, module_name, topic_area, 'missing_code' AS reason FROM r WHERE module_code IS NULL
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'missing_name' AS reason FROM r WHERE module_name IS NULL
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'missing_topic' AS reason FROM r WHERE topic_area IS NULL
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'code_too_long' AS reason FROM r WHERE length(module_code) > 20
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'name_too_long' AS reason FROM r WHERE length(module_name) > 100
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'topic_too_long' AS reason FROM r WHERE length(topic_area) > 100
UNION ALL
SELECT batch_id, module_code, module_name, topic_area, 'repeated_code' AS reason FROM r WHERE module_code IS NOT NULL AND key_rows >= 2)
SELECT batch_id, module_code, module_name, topic_area, reason, COUNT(*)::BIGINT AS row_count FROM x GROUP BY ALL
