-- Unresolved staged keys beside the stored keys that differ only in case or outer white space.
WITH staged AS (SELECT 'module_code' AS key_column, module_code AS k FROM staged_assessments
                UNION ALL SELECT 'assessment_name', assessment_name FROM staged_results
                UNION ALL SELECT 'learner_code', learner_code FROM staged_results),
     stored AS (SELECT 'module_code' AS key_column, module_code AS k FROM learning_modules
                UNION SELECT 'assessment_name', assessment_name FROM assessments
                UNION SELECT 'learner_code', learner_code FROM learners),
     space AS (SELECT '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+' AS s),
     folded AS (SELECT key_column, k, lower(regexp_replace(k, '^' || s || '|' || s || '$', '', 'g')) AS f FROM stored, space),
     open AS (SELECT key_column, k, COUNT(*) AS n FROM staged WHERE k IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM stored t WHERE t.key_column = staged.key_column AND t.k = staged.k)
              GROUP BY key_column, k)
SELECT o.key_column, o.k AS staged_key, t.k AS stored_key, o.n AS staged_rows
FROM open o, space, folded t
WHERE t.key_column = o.key_column AND t.f = lower(regexp_replace(o.k, '^' || s || '|' || s || '$', '', 'g'))
