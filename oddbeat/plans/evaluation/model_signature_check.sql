WITH supplied AS (
    SELECT [if(isfinite(signal_1), 'signal_1', NULL), if(isfinite(signal_2), 'signal_2', NULL),
            if(signal_3 IS NULL, NULL, 'signal_3'), if(epoch IS NULL, NULL, 'epoch')] AS finite
    FROM labelled_features),
entries AS (
    SELECT model_name, model_version, generate_subscripts(signature, 1)::INT - 1 AS input_no,
           unnest(signature) AS entry, list_transform(signature, lambda e: e.name) AS needed
    FROM model_versions)
SELECT model_name, model_version, input_no, entry.name AS input_name, entry.dtype AS dtype,
       entry.name IN ('signal_1', 'signal_2', 'signal_3', 'epoch') AS available,
       (SELECT count(*) FROM supplied WHERE NOT list_contains(finite, entry.name)) AS unusable_rows,
       (SELECT count(*) FROM supplied WHERE list_has_all(finite, needed)) AS scorable_rows
FROM entries
