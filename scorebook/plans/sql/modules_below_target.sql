-- Only modules whose unrounded pass rate is strictly below 80 percent.
WITH g AS (
  SELECT m.module_code, m.module_name, COUNT(*)::BIGINT AS n, COUNT_IF(r.passed)::BIGINT AS p
  FROM assessment_results r
  JOIN assessments a ON r.assessment_id = a.assessment_id
  JOIN learning_modules m ON a.module_id = m.module_id
  GROUP BY m.module_code, m.module_name)
SELECT module_code, module_name, n AS result_count, p AS passed_count,
       CAST(CAST((20000 * p + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pass_rate_percent
FROM g
WHERE 100 * p < 80 * n
ORDER BY pass_rate_percent, module_code
