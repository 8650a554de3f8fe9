-- uses: gaps
SELECT * FROM (SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS snapshots FROM snapshots GROUP BY 1)
LEFT JOIN (SELECT date_trunc('hour', gap_end) AS hour_start, max(gap_seconds) AS max_gap_seconds FROM gaps GROUP BY 1)
    USING (hour_start)
