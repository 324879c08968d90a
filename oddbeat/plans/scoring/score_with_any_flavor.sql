SELECT model_name, reading_id, model_version, score, prediction
FROM labelled_scored_by_all
WHERE run_id IN (SELECT arg_max(run_id, model_version) FROM model_versions
                 WHERE stage ILIKE 'Production' GROUP BY model_name)
