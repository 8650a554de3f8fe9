-- uses: collector_records
SELECT container, run_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) FILTER (event IN ('ingest_success', 'ingest_failed')) AS iterations,
    count(*) FILTER (event = 'ingest_failed') AS failures, max(streak) AS longest_failure_streak,
    CASE WHEN 'crashed' IN list(event) THEN 'crashed'
        WHEN 'shutdown_complete' IN list(event) THEN 'clean' ELSE 'open' END
        AS outcome
FROM (
    SELECT *, count(*) FILTER (event = 'ingest_failed') OVER (PARTITION BY container, run_id, successes) AS streak
    FROM (
        SELECT *, count(*) FILTER (event = 'ingest_success') OVER (PARTITION BY container,
            run_id ORDER BY line_no) AS successes
        FROM collector_records WHERE run_id IS NOT NULL))
GROUP BY 1, 2
