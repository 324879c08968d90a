WITH extent AS (
    SELECT if(min(loss) = max(loss), 0.5, 0) AS margin, min(loss) - margin AS low,
           (max(loss) + margin - low) / 50 AS width
    FROM window_losses HAVING count(*) > 0),
bins AS (
    SELECT bin_no::INT AS bin_no, low + bin_no * width AS lower_edge,
           low + (bin_no + 1) * width AS upper_edge
    FROM extent, range(50) AS numbers(bin_no))
SELECT *, (SELECT count(*) FROM window_losses
           WHERE loss >= lower_edge AND (loss < upper_edge OR bin_no = 49)) AS window_count
FROM bins
