-- Every stored result with its module, assessment and learner context.
SELECT m.module_code, m.module_name, m.topic_area, a.assessment_name, a.assessment_date,
       l.learner_code, l.learner_name, r.score, r.passed
FROM assessment_results r
JOIN assessments a ON r.assessment_id = a.assessment_id
JOIN learning_modules m ON a.module_id = m.module_id
JOIN learners l ON r.learner_id = l.learner_id
ORDER BY a.assessment_date, m.module_code, l.learner_code, a.assessment_name
