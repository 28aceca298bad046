-- Per learner and assessment date: results and passes on the date and cumulatively up to it.
WITH d AS (
  SELECT r.learner_id, a.assessment_date, COUNT(*)::BIGINT AS n, COUNT_IF(r.passed)::BIGINT AS p
  FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
  GROUP BY r.learner_id, a.assessment_date)
SELECT l.learner_code, d.assessment_date, d.n AS results_on_date, d.p AS passed_on_date,
       SUM(d.n) OVER (PARTITION BY d.learner_id ORDER BY d.assessment_date)::BIGINT AS cumulative_results,
       SUM(d.p) OVER (PARTITION BY d.learner_id ORDER BY d.assessment_date)::BIGINT AS cumulative_passed
FROM d JOIN learners l ON d.learner_id = l.learner_id
