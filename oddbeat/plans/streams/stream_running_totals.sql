SELECT count(*) AS total_records, count(*) FILTER (prediction = -1) AS count_anomalies
FROM landed_scored
