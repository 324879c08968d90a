SELECT source_file, count(*) AS records,
       count(*) FILTER (timestamp IS NULL) AS bad_times,
       count(*) FILTER ((isfinite(signal_1) AND isfinite(signal_2)) IS NOT TRUE OR signal_3 IS NULL)
           AS bad_signals,
       count(*) FILTER (device_id IS NULL) AS missing_devices,
       count(*) FILTER (anomaly IS NULL OR anomaly NOT IN (1, -1)) AS bad_labels,
       count(*) FILTER (is_complete) AS complete_records,
       count(*) FILTER (anomaly = -1) AS outliers,
       count(*) - count(DISTINCT (clock_text, device_id, signal_1, signal_2, signal_3, anomaly))
           AS repeats,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM labelled_features GROUP BY source_file
