SELECT line_id, source_file, run_no, timestamp, prediction
FROM landed_scored
JOIN (SELECT source_file, (2 - row_number() OVER (ORDER BY source_file) % 2)::INT AS run_no
      FROM landed_files) USING (source_file)
