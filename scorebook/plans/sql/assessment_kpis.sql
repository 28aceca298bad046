-- Per assessment with results: count, exact mean, passes and pass rate.
WITH g AS (
  SELECT a.assessment_id, a.assessment_name, m.module_code, a.assessment_date, a.max_score, a.pass_score,
         COUNT(*)::BIGINT AS n, COUNT(r.score)::BIGINT AS ns,
         SUM(CAST(r.score * 100 AS BIGINT))::HUGEINT AS cents,
         COUNT_IF(r.passed)::BIGINT AS p
  FROM assessment_results r
  JOIN assessments a ON r.assessment_id = a.assessment_id
  JOIN learning_modules m ON a.module_id = m.module_id
  GROUP BY ALL)
SELECT assessment_id, assessment_name, module_code, assessment_date, max_score, pass_score, n AS result_count,
       CAST(CAST(sign(cents) * ((20000 * abs(cents) + ns) // (2 * ns)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(9,6)) AS average_score,
       p AS passed_count,
       CAST(CAST((20000 * p + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pass_rate_percent
FROM g
ORDER BY assessment_date, assessment_id
