-- Each result's rank among results of its assessment, highest score first, with the takers.
SELECT result_id, assessment_id, learner_id, score,
       CAST(RANK() OVER (PARTITION BY assessment_id ORDER BY score DESC) AS INTEGER) AS rank,
       COUNT(*) OVER (PARTITION BY assessment_id)::BIGINT AS takers
FROM assessment_results
