SELECT anomaly, prediction, count(*) AS count_records, avg(score) AS mean_score
FROM labelled_scored GROUP BY anomaly, prediction
