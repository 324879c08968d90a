SELECT device_id, hour, anomaly_count FROM landed_hourly ORDER BY hour
