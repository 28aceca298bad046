-- Per module, learners ranked in the top three by rounded average score, ties at the cut kept.
WITH g AS (
  SELECT a.module_id, r.learner_id, COUNT(*)::BIGINT AS n, COUNT(r.score)::BIGINT AS ns,
         SUM(CAST(r.score * 100 AS BIGINT))::HUGEINT AS cents
  FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
  GROUP BY a.module_id, r.learner_id),
v AS (
  SELECT module_id, learner_id, n,
         CAST(CAST(sign(cents) * ((20000 * abs(cents) + ns) // (2 * ns)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(9,6)) AS average_score
  FROM g),
k AS (SELECT *, RANK() OVER (PARTITION BY module_id ORDER BY average_score DESC) AS rk FROM v)
SELECT m.module_code, l.learner_code, k.n AS results_taken, k.average_score, CAST(k.rk AS INTEGER) AS rank
FROM k JOIN learning_modules m ON k.module_id = m.module_id JOIN learners l ON k.learner_id = l.learner_id
WHERE k.rk <= 3
