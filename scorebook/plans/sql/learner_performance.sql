-- Per learner: results taken, exact mean (half-up, six places), passed and failed counts.
WITH g AS (
  SELECT l.learner_code, l.learner_name,
         COUNT(*)::BIGINT AS n, COUNT(r.score)::BIGINT AS ns,
         SUM(CAST(r.score * 100 AS BIGINT))::HUGEINT AS cents,
         COUNT_IF(r.passed)::BIGINT AS p, COUNT_IF(NOT r.passed)::BIGINT AS f
  FROM assessment_results r
  JOIN learners l ON r.learner_id = l.learner_id
  GROUP BY l.learner_id, l.learner_code, l.learner_name)
SELECT learner_code, learner_name, n AS assessments_taken,
       CAST(CAST(sign(cents) * ((20000 * abs(cents) + ns) // (2 * ns)) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(9,6)) AS average_score,
       p AS passed_assessments, f AS failed_assessments
FROM g
ORDER BY average_score DESC, learner_code
