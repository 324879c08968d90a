SELECT source_file, min(landed_at) AS landed_at, count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS text_bytes,
       count(*) FILTER (is_corrupt IS NULL) AS blank_lines,
       count(*) FILTER (is_corrupt) AS corrupt_lines,
       count(*) FILTER (NOT is_corrupt) AS readable_records,
       count(*) FILTER (NOT is_corrupt AND line_id IN (SELECT line_id FROM rescued_fields))
           AS drifted_records
FROM landing_lines LEFT JOIN (SELECT line_id, is_corrupt FROM landed_records) USING (line_id)
GROUP BY source_file
