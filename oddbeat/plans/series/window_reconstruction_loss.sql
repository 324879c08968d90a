SELECT series_id, pos, reconstruction, loss, above_stored AS is_anomaly FROM window_losses
