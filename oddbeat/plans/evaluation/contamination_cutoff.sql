WITH found AS (SELECT quantile_cont(score, 0.995) FROM landed_scored)
SELECT count(score) AS scored_records, (FROM found) AS cutoff,
       count(*) FILTER (score > (FROM found) + 1e-12) AS flagged_by_cutoff,
       (SELECT threshold FROM production_forest) AS stored_threshold,
       count(*) FILTER (prediction = -1) AS flagged_by_stored
FROM landed_scored
