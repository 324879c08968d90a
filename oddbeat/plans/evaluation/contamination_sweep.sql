WITH judged AS (FROM labelled_scored WHERE score IS NOT NULL AND anomaly IN (1, -1)),
cutoffs AS (
    SELECT unnest([0.001, 0.002, 0.005, 0.01, 0.02, 0.05]::DOUBLE[]) AS contamination,
           unnest(quantile_cont(score, [0.999, 0.998, 0.995, 0.99, 0.98, 0.95])) AS cutoff
    FROM judged)
SELECT contamination, cutoff,
       count(*) FILTER (anomaly = -1 AND prediction = -1) AS tp,
       count(*) FILTER (anomaly = 1 AND prediction = -1) AS fp,
       count(*) FILTER (anomaly = -1 AND prediction = 1) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS outlier_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS outlier_recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS outlier_f1
FROM (SELECT cutoffs.*, anomaly, if(score > cutoff + 1e-12, -1, 1) AS prediction
      FROM cutoffs LEFT JOIN judged ON true)
GROUP BY contamination, cutoff
