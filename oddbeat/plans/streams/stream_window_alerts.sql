SELECT series_id, pos + 9 AS arrival_no, end_time AS measured_at, window_values[10] AS value, loss
FROM arrival_losses WHERE above_stored
