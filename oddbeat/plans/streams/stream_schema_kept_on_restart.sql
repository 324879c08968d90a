SELECT field, bool_or(file_no = 1) AS in_schema, if(in_schema, count(*), 0) AS column_values,
       if(in_schema, 0, count(*)) AS rescued_values
FROM (SELECT file_no, unnest(json_keys(doc)) AS field, unnest(doc ->> '$.*') AS value
      FROM landed_records JOIN landed_files USING (source_file))
WHERE value IS NOT NULL
GROUP BY field
