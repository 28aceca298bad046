-- Results per module and ten-point band of 100 * score / max_score, clamped to 0..100.
SELECT m.module_code,
       CAST(LEAST(GREATEST(10 * floor(CAST(CAST(r.score * 1000 AS BIGINT) AS DOUBLE)
                                      / CAST(CAST(a.max_score * 100 AS BIGINT) AS DOUBLE)), 0), 100) AS INTEGER) AS band,
       COUNT(*)::BIGINT AS result_count, COUNT_IF(r.passed)::BIGINT AS passed_count
FROM assessment_results r JOIN assessments a ON r.assessment_id = a.assessment_id
JOIN learning_modules m ON a.module_id = m.module_id
WHERE a.max_score > 0
GROUP BY 1, 2
