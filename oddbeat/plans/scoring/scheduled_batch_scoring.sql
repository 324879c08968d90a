SELECT make_timestamp(epoch_us(f.landed_at))::DATE AS run_date,
       count(DISTINCT source_file) AS files, count(line_id) AS records,
       count(*) FILTER (prediction = -1) AS anomalies,
       count(line_id) - count(prediction) AS unscored,
       (sum(count(line_id)) OVER (ORDER BY run_date))::BIGINT AS table_records
FROM landed_files AS f LEFT JOIN landed_scored USING (source_file)
GROUP BY run_date
