WITH counts AS (
    SELECT bin_no::INT AS bin_no, bin_no / 50 AS lower_edge,
           (SELECT count(score) FROM labelled_scored WHERE least(floor(score * 50), 49) = bin_no)
               AS baseline_records,
           (SELECT count(score) FROM landed_scored WHERE least(floor(score * 50), 49) = bin_no)
               AS landed_records
    FROM range(50) AS bins(bin_no))
SELECT *, baseline_records / nullif(sum(baseline_records) OVER (), 0) AS baseline_share,
       landed_records / nullif(sum(landed_records) OVER (), 0) AS landed_share
FROM counts
