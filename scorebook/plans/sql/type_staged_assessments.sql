-- Staged assessments cast to the mart's types; nulls mark values that do not fit.
WITH t AS (
  SELECT module_code, assessment_name,
         CASE WHEN regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(assessment_date, '%Y-%m-%d') AS DATE) END AS assessment_date,
         CASE WHEN abs(round(max_score, 2)) <= 999.99 THEN CAST(round(max_score, 2) AS DECIMAL(5,2)) END AS max_score,
         CASE WHEN abs(round(pass_score, 2)) <= 999.99 THEN CAST(round(pass_score, 2) AS DECIMAL(5,2)) END AS pass_score,
         batch_id
  FROM staged_assessments)
SELECT module_code, assessment_name, assessment_date, max_score, pass_score,
       assessment_date IS NOT NULL AS date_ok,
       max_score IS NOT NULL AND pass_score IS NOT NULL AS scores_ok, batch_id
FROM t
