SELECT line_id, r.device_id, r.signal_1, r.signal_2, r.signal_3, firmware, battery,
       stored.prediction AS previous_prediction, r.prediction, coalesce(keys, []) AS still_rescued
FROM recovered_scored AS r JOIN landed_scored AS stored USING (line_id)
LEFT JOIN (SELECT line_id, list(field ORDER BY field) AS keys
           FROM rescued_fields ANTI JOIN taken_values USING (line_id, field) GROUP BY ALL)
     USING (line_id)
