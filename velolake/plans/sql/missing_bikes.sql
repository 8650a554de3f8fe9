-- uses: last_status
SELECT bike_number, domain, status.fetched_at AS last_seen_at,
    (epoch_us(newest) - epoch_us(last_seen_at)) // 1000000 AS absent_seconds, active AS was_active,
    status.lat AS latitude, status.lng AS longitude, coalesce(name, 'Free-floating') AS location_name
FROM last_status AS status
JOIN (SELECT *, max(fetched_at) OVER (PARTITION BY domain) AS newest FROM snapshots) USING (snapshot_id)
LEFT JOIN places USING (place_uid)
WHERE absent_seconds >= 7200
