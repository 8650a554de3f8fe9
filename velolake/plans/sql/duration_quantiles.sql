-- uses: series_rates
WITH buckets AS (
    SELECT eval_time, try_cast(try_cast(labels AS json) ->> 'le' AS double) AS bound,
        max(sum(rate)) OVER (PARTITION BY eval_time ORDER BY bound) AS reached
    FROM series_rates WHERE window_s = 300 AND metric = 'app_iteration_duration_seconds_bucket' AND NOT isnan(bound)
    GROUP BY 1, 2),
histograms AS (
    SELECT eval_time, [0] || list(bound ORDER BY bound) AS bounds, [0] || list(reached ORDER BY bound) AS sums
    FROM buckets GROUP BY 1 HAVING isinf(max(bound))),
ranks AS (
    SELECT *, list_filter(range(2, len(sums) + 1), lambda i: sums[i] >= q * sums[-1] * (1 - 1e-9))[1] AS hit
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]) AS q FROM histograms)),
estimates AS (
    SELECT eval_time, q, CASE
        WHEN sums[-1] = 0 OR len(bounds) = 2 THEN NULL
        WHEN hit = len(bounds) THEN bounds[-2]
        ELSE bounds[hit - 1] + (bounds[hit] - bounds[hit - 1]) * (q * sums[-1] - sums[hit - 1])
            / (sums[hit] - sums[hit - 1])
        END AS seconds
    FROM ranks)
SELECT eval_time, max(seconds) FILTER (q = 0.5) AS p50, max(seconds) FILTER (q = 0.95) AS p95,
    max(seconds) FILTER (q = 0.99) AS p99
FROM estimates GROUP BY 1
