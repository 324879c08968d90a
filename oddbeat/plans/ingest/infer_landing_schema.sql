WITH members AS (
    SELECT unnest(json_keys(doc)) AS field, unnest(doc -> '$.*') AS value FROM landed_records),
kinds AS (
    SELECT field, count(*) AS filled,
           CASE json_type(value)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double'
               ELSE if(try_cast(value AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
    FROM members WHERE json_type(value) != 'NULL' GROUP BY ALL)
SELECT field, (row_number() OVER (ORDER BY field) - 1)::INT AS field_no,
       CASE WHEN count(*) = 1 THEN min(kind)
            WHEN list(kind ORDER BY kind) = ['bigint', 'double'] THEN 'double'
            ELSE 'string' END AS inferred_type,
       first(kind ORDER BY filled DESC, kind) AS commonest_type,
       sum(filled)::BIGINT AS filled_records
FROM kinds GROUP BY field
