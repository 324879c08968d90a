SELECT now.device_id, now.hour, now.anomaly_count, earlier.anomaly_count AS previous_count,
       CASE WHEN previous_count IS NULL THEN 'inserted'
            WHEN now.anomaly_count > previous_count THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM landed_hourly AS now
LEFT JOIN first_half_hourly AS earlier
       ON now.device_id IS NOT DISTINCT FROM earlier.device_id AND now.hour = earlier.hour
