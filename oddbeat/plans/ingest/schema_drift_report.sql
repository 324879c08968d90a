SELECT field, reason, count(*) AS records, count(DISTINCT source_file) AS files,
       count(DISTINCT device_id) AS devices,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) / (SELECT count(*) FROM landed_records) AS record_share
FROM rescued_fields JOIN landed_records USING (line_id)
GROUP BY field, reason
