-- Every module with results against the 80 percent target, judged on the unrounded rate.
WITH g AS (
  SELECT m.module_code, m.module_name, COUNT(*)::BIGINT AS n, COUNT_IF(r.passed)::BIGINT AS p
  FROM assessment_results r
  JOIN assessments a ON r.assessment_id = a.assessment_id
  JOIN learning_modules m ON a.module_id = m.module_id
  GROUP BY m.module_code, m.module_name)
SELECT module_code, module_name, n AS result_count,
       CAST(CAST((20000 * p + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pass_rate_percent,
       CASE WHEN 100 * p < 80 * n THEN 'Below target' ELSE 'On target' END AS status
FROM g
ORDER BY pass_rate_percent, module_code
