-- Per learner and module: results taken, exact mean, passes, failures, all passed.
WITH g AS (
  SELECT l.learner_code, m.module_code,
         COUNT(*)::BIGINT AS n, COUNT(r.score)::BIGINT AS ns,
         SUM(CAST(r.score * 100 AS BIGINT))::HUGEINT AS cents,
         COUNT_IF(r.passed)::BIGINT AS p, COUNT_IF(NOT r.passed)::BIGINT AS f
  FROM assessment_results r
  JOIN assessments a ON r.assessment_id = a.assessment_id
  JOIN learning_modules m ON a.module_id = m.module_id
  JOIN learners l ON r.learner_id = l.learner_id
  GROUP BY l.learner_id, l.learner_code, m.module_id, m.module_code)
SELECT learner_code, module_code, n AS results_taken,
       CAST(CAST(sign(cents) * ((20000 * abs(cents) + ns) // (2 * ns)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(9,6)) AS average_score,
       p AS passed_count, f AS failed_count, f = 0 AS all_passed
FROM g
ORDER BY learner_code, module_code
