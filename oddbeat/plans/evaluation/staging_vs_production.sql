SELECT p.prediction AS production_prediction, s.prediction AS staging_prediction,
       count(*) AS records, count(DISTINCT p.device_id) AS devices,
       avg(p.score) AS mean_production_score, avg(s.score) AS mean_staging_score
FROM landed_scored AS p JOIN landed_scored_by_staging AS s USING (line_id)
GROUP BY ALL
