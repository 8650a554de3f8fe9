-- uses: history_neighbours AS neighbours, inferred_movements
SELECT bike_number, spell_no, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    (epoch_us(last_seen_at) - epoch_us(first_seen_at) + 500000) // 1000000 AS dwell_seconds,
    first(COLUMNS('^(place_uid|lat|lng)$') ORDER BY fetched_at, snapshot_id), count(*) AS sightings
FROM (
    SELECT sighting.*,
        1 + count(end_snapshot_id) OVER (PARTITION BY sighting.bike_number ORDER BY fetched_at, snapshot_id) AS spell_no
    FROM bike_status AS sighting
    LEFT JOIN inferred_movements AS move ON move.bike_number = sighting.bike_number AND end_snapshot_id = snapshot_id)
GROUP BY 1, 2
