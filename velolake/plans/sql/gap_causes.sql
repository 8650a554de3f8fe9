-- uses: gaps, collector_records
SELECT gaps.domain, gap_start, gap_end, gap_seconds,
    count(*) FILTER (event = 'ingest_failed') AS failures, count(*) FILTER (event = 'startup_success') AS restarts,
    CASE WHEN restarts > 0 THEN 'restart' WHEN failures > 0 THEN 'failures' ELSE 'unexplained' END AS cause
FROM gaps LEFT JOIN collector_records AS logged ON logged.domain = gaps.domain AND ts > gap_start AND ts <= gap_end
GROUP BY 1, 2, 3, 4
