-- Stored results whose latest re-sent score differs, with the score and flag that replace the stored ones.
WITH r AS (SELECT a.assessment_id, l.learner_id, s.batch_id, s.score, a.pass_score
           FROM staged_results s JOIN assessments a ON s.assessment_name = a.assessment_name
           JOIN learners l ON s.learner_code = l.learner_code
           WHERE abs(round(s.score, 2)) <= 999.99),
     latest AS (SELECT *, MAX(batch_id) OVER (PARTITION BY assessment_id, learner_id) AS last_batch FROM r),
     p AS (SELECT assessment_id, learner_id, batch_id, MIN(score) AS score, MAX(pass_score) AS pass_score
           FROM latest WHERE batch_id = last_batch GROUP BY assessment_id, learner_id, batch_id
           HAVING MIN(score) = MAX(score))
SELECT t.result_id, t.assessment_id, t.learner_id, t.score AS old_score, round(p.score, 2)::DECIMAL(5, 2) AS new_score,
       t.passed AS old_passed, p.score >= p.pass_score AS new_passed, p.batch_id
FROM assessment_results t JOIN p ON t.assessment_id = p.assessment_id AND t.learner_id = p.learner_id
WHERE round(p.score, 2) IS DISTINCT FROM t.score
