SELECT *, 60 AS expected_interval_s, gap_seconds // 60 - 1 AS missing_count
FROM (
    SELECT domain, lag(fetched_at) OVER (PARTITION BY domain ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM snapshots)
WHERE gap_seconds > 90
