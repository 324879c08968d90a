SELECT line_id, p.timestamp, p.device_id,
       p.model_version AS previous_version, p.prediction AS previous_prediction,
       s.model_version, s.prediction
FROM landed_scored AS p JOIN landed_scored_by_staging AS s USING (line_id)
