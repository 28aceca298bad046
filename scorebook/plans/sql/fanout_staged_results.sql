-- Staged names that match several stored assessments and the result rows they would create.
WITH shared AS (SELECT assessment_name, COUNT(*)::BIGINT AS matches FROM assessments
                WHERE assessment_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2),
     staged AS (SELECT assessment_name, COUNT(*)::BIGINT AS staged_rows FROM staged_results
                WHERE assessment_name IS NOT NULL GROUP BY 1)
SELECT s.assessment_name, h.matches, s.staged_rows, s.staged_rows * h.matches AS result_rows
FROM staged s JOIN shared h ON s.assessment_name = h.assessment_name
