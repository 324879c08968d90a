SELECT line_id, source_file, model_version, prediction
FROM landed_scored JOIN landed_files USING (source_file) WHERE in_first_half
UNION ALL
SELECT line_id, source_file, model_version, prediction
FROM landed_scored_by_staging JOIN landed_files USING (source_file) WHERE NOT in_first_half
