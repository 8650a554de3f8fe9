-- uses: collector_records
SELECT * EXCLUDE (durations),
    array_to_string([len(list_filter(durations, lambda ms: ms <= bound))
        FOR bound IN [5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000]], ',') AS bucket_counts
FROM (
    SELECT container, line_no, run_id, ts AS finished_at, count(*) OVER run AS iterations_total,
        count(reason) OVER run AS failures_total, count(*) FILTER (reason = 'db') OVER run AS db_failures,
        count(*) FILTER (reason = 'http') OVER run AS http_failures,
        count(*) FILTER (reason = 'unknown') OVER run AS unknown_failures,
        (sum(duration_ms) OVER run)::bigint AS duration_sum_ms, list(duration_ms) OVER run AS durations
    FROM (
        SELECT *, try_cast(record ->> 'duration_ms' AS bigint) AS duration_ms, CASE
            WHEN event = 'ingest_success' THEN NULL
            WHEN (record ->> 'exception_type') IN ('OperationalError', 'InterfaceError', 'UniqueViolation') THEN 'db'
            WHEN (record ->> 'exception_type') IN ('URLError', 'HTTPError') THEN 'http'
            ELSE 'unknown' END AS reason
        FROM collector_records
        WHERE event IN ('ingest_success', 'ingest_failed') AND run_id IS NOT NULL
            AND json_type(record, '$.duration_ms') IN ('BIGINT', 'UBIGINT'))
    WINDOW run AS (PARTITION BY container, run_id ORDER BY line_no))
