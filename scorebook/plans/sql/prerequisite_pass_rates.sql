-- For each ordered pair of modules, pass rates in the second after a pass or only fails in the first, result by result.
WITH taken AS (
  SELECT ROW_NUMBER() OVER () AS n, r.learner_id, r.passed, a.module_id, a.assessment_date
  FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id),
judged AS (
  SELECT e.module_id AS earlier_id, t.module_id, t.n, ANY_VALUE(t.passed) AS passed, BOOL_OR(e.passed) AS after_pass
  FROM taken t JOIN taken e
    ON e.learner_id = t.learner_id AND e.module_id <> t.module_id AND e.assessment_date < t.assessment_date
  GROUP BY e.module_id, t.module_id, t.n),
counted AS (
  SELECT earlier_id, module_id,
         COUNT(*) FILTER (WHERE after_pass) AS rp, COUNT(*) FILTER (WHERE after_pass AND passed) AS pp,
         COUNT(*) FILTER (WHERE NOT after_pass) AS rf, COUNT(*) FILTER (WHERE NOT after_pass AND passed) AS pf
  FROM judged GROUP BY earlier_id, module_id)
SELECT e.module_code AS earlier_module_code, m.module_code,
       rp AS results_after_pass, pp AS passed_after_pass,
       CASE WHEN rp > 0 THEN CAST(((200 * 100 * pp + rp) // (2 * rp)) AS DECIMAL(10,0)) / 100 END::DECIMAL(5,2) AS rate_after_pass,
       rf AS results_after_fail, pf AS passed_after_fail,
       CASE WHEN rf > 0 THEN CAST(((200 * 100 * pf + rf) // (2 * rf)) AS DECIMAL(10,0)) / 100 END::DECIMAL(5,2) AS rate_after_fail
FROM counted c JOIN learning_modules m ON m.module_id = c.module_id JOIN learning_modules e ON e.module_id = c.earlier_id
