SELECT domain, max(fetched_at) AS last_fetched_at,
    trunc((epoch_us(timestamptz '2025-06-03 08:00:00+00') - epoch_us(last_fetched_at)) / 1e6)::bigint AS age_seconds,
    180 AS max_age_seconds, CASE WHEN age_seconds <= 180 THEN 'ok' ELSE 'fail' END AS status
FROM snapshots FULL JOIN cities USING (domain)
WHERE domain IS NOT NULL GROUP BY domain
