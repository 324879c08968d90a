SELECT source_file, count(*) AS records, count(delay) AS timed_records,
       count(*) FILTER (delay < 0) AS early_records,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(timestamp)) / 1e6 AS delay FROM landed_records)
GROUP BY source_file
