WITH judged AS (
    FROM labelled_scored_by_staging WHERE prediction IS NOT NULL AND anomaly IN (1, -1)),
counts AS (
    SELECT class,
           (SELECT count(*) FROM judged WHERE anomaly = class) AS support,
           (SELECT count(*) FROM judged WHERE prediction = class) AS claimed,
           (SELECT count(*) FROM judged WHERE anomaly = class AND prediction = class) AS hits
    FROM (VALUES (-1), (1)) AS classes(class)),
per_class AS (
    SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight,
           coalesce(sum(hits) OVER () / nullif(sum(support) OVER (), 0), 0) AS accuracy
    FROM counts)
SELECT class::VARCHAR AS report_row, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM per_class
UNION ALL
SELECT 'accuracy', max(accuracy), max(accuracy), max(accuracy), sum(support)::BIGINT FROM per_class
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM per_class
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT
FROM per_class
