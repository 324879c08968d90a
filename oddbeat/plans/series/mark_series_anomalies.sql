SELECT series_id, pos, measured_at, value, loss, coalesce(above_spread, false) AS is_anomaly
FROM placed_points LEFT JOIN window_losses USING (series_id, pos)
