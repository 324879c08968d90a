SELECT reading_id, timestamp::DATE AS event_date, timestamp, device_id,
       signal_1, signal_2, signal_3, prediction
FROM raw_scored
