WITH lines AS (
    SELECT DISTINCT container, line_no, try_cast(try_cast(line AS json) ->> 'time' AS timestamptz) AS stamp
    FROM log_lines WHERE project = 'fleet'),
stored AS (
    SELECT 'logs' AS store, container AS origin,
        last_value(stamp IGNORE NULLS) OVER (PARTITION BY container ORDER BY line_no) AS moment
    FROM lines
    UNION ALL
    SELECT 'metrics', instance, ts FROM (SELECT DISTINCT metric, instance, labels, ts FROM metric_samples)),
judged AS (
    SELECT *, coalesce(moment < timestamptz '2025-06-17 07:30:00Z' - INTERVAL 336 HOURS, false) AS expired FROM stored)
SELECT store, origin, count(*) AS rows_before, count(*) FILTER (expired) AS rows_expired,
    count(*) FILTER (NOT expired) AS rows_kept, min(moment) FILTER (NOT expired) AS oldest_kept_at,
    max(moment) FILTER (NOT expired) AS newest_kept_at
FROM judged GROUP BY 1, 2
