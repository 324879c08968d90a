SELECT line_id, timestamp, device_id, signal_1, signal_2, signal_3, score
FROM landed_scored WHERE prediction = -1
