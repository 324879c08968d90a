SELECT shard, sequence_no, enqueued_at, is_corrupt, timestamp, device_id,
       signal_1, signal_2, signal_3, prediction
FROM bus_scored
UNION ALL BY NAME
SELECT DISTINCT shard, sequence_no, enqueued_at, true AS is_corrupt
FROM bus_messages WHERE body IS NOT NULL AND try(decode(body)) IS NULL
