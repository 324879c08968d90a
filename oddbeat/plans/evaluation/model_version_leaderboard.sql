WITH judged AS (FROM labelled_scored_by_all WHERE is_complete AND anomaly IN (1, -1)),
areas AS (
    SELECT run_id, avg((sign(outlier.score - normal.score) + 1) / 2) AS roc_auc
    FROM judged AS outlier JOIN judged AS normal USING (run_id)
    WHERE outlier.anomaly = -1 AND normal.anomaly = 1 GROUP BY run_id)
SELECT m.model_name, m.model_version, run_id, count(anomaly) AS records,
       count(*) FILTER (anomaly = -1 AND prediction = -1) AS tp,
       count(*) FILTER (anomaly = 1 AND prediction = -1) AS fp,
       count(*) FILTER (anomaly = -1 AND prediction = 1) AS fn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS outlier_f1, roc_auc,
       (rank() OVER (ORDER BY outlier_f1 DESC))::INT AS f1_rank
FROM reading_models AS m LEFT JOIN judged USING (run_id) LEFT JOIN areas USING (run_id)
GROUP BY m.model_name, m.model_version, run_id, roc_auc
