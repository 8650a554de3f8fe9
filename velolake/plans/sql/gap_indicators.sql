-- uses: gaps
SELECT network.domain,
    coalesce(sum(missing_count) FILTER (gap_end >= timestamptz '2025-06-02 08:00:00+00'),
        0)::bigint AS missing_snapshots,
    max(gap_end) AS last_gap_end, first(gap_seconds ORDER BY gap_end DESC, gap_seconds DESC) AS last_gap_seconds
FROM (SELECT domain FROM snapshots UNION SELECT '*') AS network
LEFT JOIN gaps ON network.domain IN (gaps.domain, '*')
GROUP BY network.domain
