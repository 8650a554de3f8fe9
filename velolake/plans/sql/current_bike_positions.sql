-- uses: last_status
SELECT bike_number, domain, status.fetched_at,
    status.fetched_at = (SELECT max(fetched_at) FROM snapshots) AS newest_overall,
    status.lat AS latitude, status.lng AS longitude, coalesce(name, 'Free-floating') AS location_name
FROM last_status AS status JOIN snapshots AS poll USING (snapshot_id) LEFT JOIN places USING (place_uid)
WHERE status.fetched_at = (SELECT max(fetched_at) FROM snapshots WHERE domain = poll.domain)
