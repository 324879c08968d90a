SELECT series_id, pos, window_values, reconstruction, loss, above_stored AS is_anomaly
FROM latest_losses
