SELECT line_id, source_file,
       CASE WHEN is_corrupt THEN 'corrupt' WHEN timestamp IS NULL THEN 'timestamp'
            WHEN signal_1 IS NULL THEN 'signal_1' WHEN signal_2 IS NULL THEN 'signal_2'
            ELSE 'signal_3' END AS reason,
       line_text
FROM landed_records WHERE NOT is_complete
