SELECT line_id, timestamp, device_id, signal_1, signal_2, signal_3, prediction FROM landed_scored
