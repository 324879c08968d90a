SELECT count(*) AS window_count, avg(loss) AS losses_mean, stddev_samp(loss) AS losses_std,
       losses_mean + 2 * losses_std AS threshold, count(*) FILTER (above_spread) AS flagged_windows
FROM window_losses
