SELECT device_id, list(hour ORDER BY hour) AS hours,
       list(anomaly_count ORDER BY hour) AS anomaly_counts,
       sum(anomaly_count)::BIGINT AS total_anomalies
FROM landed_hourly GROUP BY device_id
