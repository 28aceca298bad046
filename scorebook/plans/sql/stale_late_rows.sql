-- Staged rows that arrived after the refresh that applied their batch.
WITH s AS (SELECT 'staged_modules' AS staged_table, batch_id, module_code, NULL::VARCHAR AS learner_code,
                  NULL::VARCHAR AS assessment_name, NULL::DECIMAL(7, 3) AS score, received_at FROM staged_modules
           UNION ALL SELECT 'staged_learners', batch_id, NULL, learner_code, NULL, NULL, received_at FROM staged_learners
           UNION ALL SELECT 'staged_assessments', batch_id, module_code, NULL, assessment_name, NULL, received_at
           FROM staged_assessments
           UNION ALL SELECT 'staged_results', batch_id, NULL, learner_code, assessment_name, score, received_at
           FROM staged_results),
     b AS (SELECT staged_table, batch_id, MIN(received_at) AS first_received FROM s GROUP BY staged_table, batch_id),
     a AS (SELECT b.staged_table, b.batch_id, MIN(started_at) AS applied_at
           FROM b JOIN load_runs ON started_at >= first_received GROUP BY b.staged_table, b.batch_id)
SELECT s.*, a.applied_at
FROM s JOIN a ON s.staged_table = a.staged_table AND s.batch_id IS NOT DISTINCT FROM a.batch_id
WHERE s.received_at > a.applied_at
