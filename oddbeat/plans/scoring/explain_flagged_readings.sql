WITH RECURSIVE
flagged AS (
    SELECT line_id, model_id, signature, score,
           list_transform(signature, lambda entry: CASE entry.name
               WHEN 'signal_1' THEN signal_1 WHEN 'signal_2' THEN signal_2
               WHEN 'signal_3' THEN signal_3 WHEN 'epoch' THEN epoch END) AS x
    FROM landed_scored, production_forest WHERE prediction = -1),
path AS (
    SELECT line_id, x, model_id, tree_no, node_no, NULL::INT AS tested, NULL::INT AS parent_size
    FROM flagged JOIN forest_nodes USING (model_id) WHERE node_no = 1
    UNION ALL
    SELECT line_id, x, model_id, tree_no, 2 * node_no + (x[feature_no + 1] > cut)::INT,
           feature_no, node_size
    FROM path JOIN forest_nodes USING (model_id, tree_no, node_no)),
credits AS (
    SELECT line_id, tested AS input_no, sum(log2(parent_size / node_size)) AS bits
    FROM path JOIN forest_nodes USING (model_id, tree_no, node_no) GROUP BY ALL)
SELECT line_id, input_no, signature[input_no + 1].name AS input_name,
       x[input_no + 1] AS input_value, score, coalesce(bits, 0) / trees AS isolation_bits,
       row_number() OVER (PARTITION BY line_id ORDER BY round(isolation_bits, 9) DESC, input_no) = 1
           AS is_main
FROM (SELECT *, unnest(range(len(x)))::INT AS input_no FROM flagged)
JOIN (SELECT model_id, count(*) AS trees FROM forest_nodes WHERE node_no = 1 GROUP BY ALL)
     USING (model_id)
LEFT JOIN credits USING (line_id, input_no)
