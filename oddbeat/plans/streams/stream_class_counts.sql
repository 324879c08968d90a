SELECT prediction, count(*) AS count_records FROM landed_scored GROUP BY prediction
