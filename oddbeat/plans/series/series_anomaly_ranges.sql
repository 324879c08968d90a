WITH flagged AS (
    SELECT *, coalesce(pos - lag(pos) OVER (PARTITION BY series_id ORDER BY pos) > 9, true) AS opens
    FROM window_losses WHERE above_stored)
SELECT series_id, min(pos) AS start_pos, max(pos) + 9 AS end_pos,
       arg_min(start_time, pos) AS start_time, arg_max(end_time, pos) AS end_time,
       count(*) AS flagged_windows, max(loss) AS max_loss
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY series_id ORDER BY pos) AS range_no FROM flagged)
GROUP BY series_id, range_no
