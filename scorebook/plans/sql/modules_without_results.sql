-- Modules none of whose assessments has a stored result, with their assessment counts.
SELECT m.module_code, m.module_name, m.topic_area,
       (SELECT COUNT(*) FROM assessments a WHERE a.module_id = m.module_id)::BIGINT AS assessment_count
FROM learning_modules m
WHERE NOT EXISTS (SELECT 1 FROM assessments a JOIN assessment_results r ON r.assessment_id = a.assessment_id
                  WHERE a.module_id = m.module_id)
