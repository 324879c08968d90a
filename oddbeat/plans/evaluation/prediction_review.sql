SELECT reading_id, signal_1, signal_2, signal_3, epoch, anomaly, score, prediction,
       CASE WHEN prediction IS NULL THEN 'unscored'
            WHEN anomaly IS NULL OR anomaly NOT IN (1, -1) THEN 'unlabelled'
            WHEN anomaly = -1 THEN if(prediction = -1, 'hit', 'miss')
            ELSE if(prediction = -1, 'false_alarm', 'normal') END AS outcome
FROM labelled_scored
