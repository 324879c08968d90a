SELECT date_trunc('hour', timestamp) AS hour, prediction, signal_name, count(*) AS records,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT timestamp, prediction, unnest(['signal_1', 'signal_2', 'signal_3']) AS signal_name,
             unnest([signal_1, signal_2, signal_3]) AS value
      FROM landed_scored WHERE is_complete)
GROUP BY ALL
