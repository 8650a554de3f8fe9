-- uses: usable_samples
-- Every series' rate at each whole minute, over windows of 60 and of 300 seconds.
WITH windows AS (
    SELECT metric, instance, labels, eval_time, window_s,
        list(value ORDER BY ts) AS v, epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
        epoch_us(min(ts)) - epoch_us(eval_time) + window_s * 1000000 AS to_start,
        epoch_us(eval_time) - epoch_us(max(ts)) AS to_end
    FROM (
        SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(7))) AS eval_time
        FROM (SELECT *, unnest([60, 300]) AS window_s FROM usable_samples))
    WHERE ts BETWEEN eval_time - to_seconds(window_s) AND eval_time
    GROUP BY metric, instance, labels, eval_time, window_s HAVING count(*) >= 2)
SELECT metric, instance, labels, eval_time, window_s,
    increase * (span + if(increase > 0, least(back, span * v[1] / increase), back) + ahead) / span / window_s AS rate
FROM (
    SELECT *, span / (len(v) - 1) AS spacing,
        list_sum(list_transform(range(1, len(v)), lambda i: if(v[i + 1] < v[i], v[i + 1], v[i + 1] - v[i])))
            AS increase,
        if(to_start < 1.1 * spacing, to_start, spacing / 2) AS back,
        if(to_end < 1.1 * spacing, to_end, spacing / 2) AS ahead
    FROM windows)
