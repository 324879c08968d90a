SELECT line_id,
       (SELECT max(model_version) + 1 FROM model_versions WHERE model_name = 'reading_forest')
           AS model_version,
       threshold, if(isfinite(signal_1 / signal_2), signal_1 / signal_2, NULL) AS score,
       (CASE WHEN score > threshold THEN -1 WHEN score <= threshold THEN 1 END)::DOUBLE
           AS prediction
FROM (SELECT line_id, signal_1, nullif(signal_2, 0) AS signal_2 FROM landed_records),
     (SELECT quantile_cont(signal_1 / signal_2, 0.995) AS threshold FROM labelled_readings
      WHERE isfinite(signal_2) AND isfinite(signal_1 / nullif(signal_2, 0)))
