-- uses: poll_counts
SELECT snapshot_id, 'ingest_success' AS event, 'info' AS level, * EXCLUDE (snapshot_id) FROM poll_counts
UNION ALL BY NAME
SELECT snapshot_id, 'ingest_failed' AS event, 'error' AS level, domain, fetched_at, reject_reason
FROM judged_polls WHERE reject_reason IS NOT NULL
UNION ALL BY NAME
SELECT *, 'snapshot_gap' AS event, 'warn' AS level,
    (epoch_us(fetched_at) - epoch_us(gap_start)) // 1000000 AS gap_seconds, gap_seconds // 60 - 1 AS missing_count
FROM (
    SELECT snapshot_id, domain, fetched_at, greatest(
        (SELECT max(fetched_at) FROM snapshots WHERE domain = poll.domain),
        (SELECT max(fetched_at) FROM accepted_polls WHERE domain = poll.domain AND snapshot_id < poll.snapshot_id)
    ) AS gap_start
    FROM poll_counts AS poll)
WHERE gap_seconds > 90
