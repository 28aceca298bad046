-- Quarantine written by the validation stream: the same rows as the batch validation of staged results.
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, assessment_name, learner_code) AS key_rows FROM staged_results),
x AS (
SELECT batch_id, assessment_name, learner_code, score, 'missing_assessment_name' AS reason FROM r WHERE assessment_name IS NULL
UNION ALL
SELECT batch_id, assessment_name, learner_code, score, 'missing_learner_code' AS reason FROM r WHERE learner_code IS NULL
UNION ALL
SELECT batch_id, assessment_name, learner_code, score, 'missing_score' AS reason FROM r WHERE score IS NULL
UNION ALL
SELECT batch_id, assessment_name, learner_code, score, 'score_out_of_range' AS reason FROM r WHERE abs(round(score, 2)) > 999.99
UNION ALL
SELECT batch_id, assessment_name, learner_code, score, 'repeated_pair' AS reason FROM r WHERE assessment_name IS NOT NULL AND learner_code IS NOT NULL AND key_rows >= 2)
SELECT batch_id, assessment_name, learner_code, score, reason, COUNT(*)::BIGINT AS row_count FROM x GROUP BY ALL
