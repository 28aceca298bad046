-- Exact median and quartiles (median of the lower and upper halves) of scores per module.
WITH s AS (
  SELECT a.module_id, r.score,
         ROW_NUMBER() OVER (PARTITION BY a.module_id ORDER BY r.score) AS pos,
         COUNT(*) OVER (PARTITION BY a.module_id) AS n
  FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id),
p AS (
  SELECT DISTINCT module_id, n, n // 2 AS h FROM s),
q AS (
  SELECT module_id, n, (n + 1) // 2 AS m_lo, n // 2 + 1 AS m_hi,
         CASE WHEN h = 0 THEN 1 ELSE (h + 1) // 2 END AS q1_lo,
         CASE WHEN h = 0 THEN 1 ELSE h // 2 + 1 END AS q1_hi,
         CASE WHEN h = 0 THEN n ELSE n - h + (h + 1) // 2 END AS q3_lo,
         CASE WHEN h = 0 THEN n ELSE n - h + h // 2 + 1 END AS q3_hi
  FROM p)
SELECT m.module_code, q.n::BIGINT AS result_count,
       CAST(MIN(s.score) AS DECIMAL(7,3)) AS min_score,
       CAST((MAX(s.score) FILTER (WHERE s.pos = q.q1_lo) + MAX(s.score) FILTER (WHERE s.pos = q.q1_hi)) * 0.5 AS DECIMAL(7,3)) AS q1,
       CAST((MAX(s.score) FILTER (WHERE s.pos = q.m_lo) + MAX(s.score) FILTER (WHERE s.pos = q.m_hi)) * 0.5 AS DECIMAL(7,3)) AS median,
       CAST((MAX(s.score) FILTER (WHERE s.pos = q.q3_lo) + MAX(s.score) FILTER (WHERE s.pos = q.q3_hi)) * 0.5 AS DECIMAL(7,3)) AS q3,
       CAST(MAX(s.score) AS DECIMAL(7,3)) AS max_score
FROM s JOIN q ON s.module_id = q.module_id JOIN learning_modules m ON s.module_id = m.module_id
GROUP BY m.module_code, q.n
