-- Staged result rows whose assessment name or learner code matches nothing stored.
WITH g AS (
  SELECT s.batch_id, s.assessment_name, s.learner_code, COUNT(*)::BIGINT AS row_count,
         EXISTS (SELECT 1 FROM assessments a WHERE a.assessment_name = s.assessment_name) AS has_a,
         EXISTS (SELECT 1 FROM learners l WHERE l.learner_code = s.learner_code) AS has_l
  FROM staged_results s GROUP BY s.batch_id, s.assessment_name, s.learner_code)
SELECT batch_id, assessment_name, learner_code,
       CASE WHEN NOT has_a AND NOT has_l THEN 'unknown_both'
            WHEN NOT has_a THEN 'unknown_assessment' ELSE 'unknown_learner' END AS reason,
       row_count
FROM g WHERE NOT has_a OR NOT has_l
