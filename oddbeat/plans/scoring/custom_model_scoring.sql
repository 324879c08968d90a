SELECT reading_id, anomaly,
       CASE WHEN signal_1 = 0 AND signal_2 = 0 THEN 0
            WHEN isfinite(signal_1) AND isfinite(signal_2)
            THEN abs(signal_1 - 100 * signal_2) / (abs(signal_1) + abs(100 * signal_2))
       END AS score,
       (CASE WHEN score > 0.4 THEN -1 WHEN score <= 0.4 THEN 1 END)::DOUBLE AS prediction,
       CASE WHEN prediction IS NULL THEN 'unscored'
            WHEN anomaly IS NULL OR anomaly NOT IN (1, -1) THEN 'unlabelled'
            WHEN anomaly = -1 THEN if(prediction = -1, 'hit', 'miss')
            ELSE if(prediction = -1, 'false_alarm', 'normal') END AS outcome
FROM labelled_features
