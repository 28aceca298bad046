-- Quarantine of staged_learners rows with one reason per fault and the staged rows carrying it.
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, learner_code) AS key_rows FROM staged_learners),
x AS (
SELECT batch_id, learner_code, learner_name, 'missing_code' AS reason FROM r WHERE learner_code IS NULL
UNION ALL
SELECT batch_id, learner_code, learner_name, 'missing_name' AS reason FROM r WHERE learner_name IS NULL
UNION ALL
SELECT batch_id, learner_code, learner_name, 'code_too_long' AS reason FROM r WHERE length(learner_code) > 20
UNION ALL
SELECT batch_id, learner_code, learner_name, 'name_too_long' AS reason FROM r WHERE length(learner_name) > 100
UNION ALL
SELECT batch_id, learner_code, learner_name, 'repeated_code' AS reason FROM r WHERE learner_code IS NOT NULL AND key_rows >= 2)
SELECT batch_id, learner_code, learner_name, reason, COUNT(*)::BIGINT AS row_count FROM x GROUP BY ALL
