SELECT *, (sum(records) OVER so_far)::BIGINT AS total_records,
       (sum(anomalies) OVER so_far)::BIGINT AS count_anomalies
FROM (SELECT source_file, file_no, count(line_id) AS records,
             count(*) FILTER (prediction = -1) AS anomalies
      FROM landed_files LEFT JOIN landed_scored USING (source_file) GROUP BY ALL)
WINDOW so_far AS (ORDER BY file_no)
