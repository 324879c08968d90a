SELECT p.series_id, p.pos, p.spike, count(loss) AS covering_windows,
       count(*) FILTER (above_spread) AS flagged_windows, max(loss) AS max_loss,
       flagged_windows > 0 AS detected
FROM spiked_points AS p
LEFT JOIN spiked_losses AS w ON w.series_id = p.series_id AND w.pos BETWEEN p.pos - 9 AND p.pos
WHERE p.spike != 0
GROUP BY p.series_id, p.pos, p.spike
