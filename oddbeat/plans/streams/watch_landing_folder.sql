SELECT delivery_no, count(line_id) AS total_records,
       count(*) FILTER (prediction = -1) AS count_anomalies,
       count(*) FILTER (prediction = 1) AS normal_records,
       count(line_id) - count(prediction) AS unscored_records, count(line_id) AS table_records
FROM (VALUES (1), (2), (3)) AS deliveries(delivery_no)
LEFT JOIN (FROM landed_scored JOIN landed_files USING (source_file))
       ON least(file_no, 3) <= delivery_no
GROUP BY delivery_no
