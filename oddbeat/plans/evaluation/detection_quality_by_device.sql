SELECT device_id, count(*) AS records,
       count(*) FILTER (prediction IS NULL OR anomaly IS NULL OR anomaly NOT IN (1, -1)) AS skipped,
       count(*) FILTER (anomaly = -1 AND prediction = -1) AS tp,
       count(*) FILTER (anomaly = 1 AND prediction = -1) AS fp,
       count(*) FILTER (anomaly = -1 AND prediction = 1) AS fn,
       count(*) FILTER (anomaly = 1 AND prediction = 1) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS outlier_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS outlier_recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS outlier_f1
FROM labelled_scored GROUP BY device_id
