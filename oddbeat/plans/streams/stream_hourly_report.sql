SELECT device_id, hour, anomaly_count, first_time, last_time FROM bus_hourly
