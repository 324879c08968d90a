SELECT unnest(['result_table', 'running_totals', 'class_counts', 'downstream']) AS consumer,
       count(*) AS total_records, count(*) FILTER (prediction = -1) AS count_anomalies
FROM landed_scored
