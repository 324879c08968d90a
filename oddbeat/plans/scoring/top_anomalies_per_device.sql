SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY round(score, 9) DESC, line_id))::INT
           AS score_rank,
       line_id, timestamp, signal_1, signal_2, signal_3, score
FROM (SELECT DISTINCT ON (device_id, timestamp, signal_1, signal_2, signal_3) *
      FROM landed_scored WHERE prediction = -1 AND device_id IS NOT NULL ORDER BY line_id)
QUALIFY score_rank <= 5
