-- Per module and result date, the pass rate over the module's results dated in the 90 days ending then.
WITH d AS (
  SELECT m.module_code, a.assessment_date, COUNT(*)::BIGINT AS n, COUNT_IF(r.passed)::BIGINT AS p
  FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
  JOIN learning_modules m ON a.module_id = m.module_id
  GROUP BY m.module_code, a.assessment_date),
w AS (
  SELECT module_code, assessment_date,
         SUM(n) OVER (PARTITION BY module_code ORDER BY assessment_date
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS wn,
         SUM(p) OVER (PARTITION BY module_code ORDER BY assessment_date
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS wp
  FROM d)
SELECT module_code, assessment_date, wn AS window_results, wp AS window_passed,
       CAST(CAST((20000 * wp + wn) // (2 * wn) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pass_rate_percent
FROM w
