SELECT bike_number, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id, boardcomputer,
    min(fetched_at) AS started_at, max(fetched_at) AS last_inactive_at,
    last(next_at ORDER BY fetched_at, snapshot_id) AS back_at,
    first(state ORDER BY fetched_at, snapshot_id) AS first_state, count(*) AS sightings
FROM (
    SELECT *, sum(active::int) OVER history AS spell, lead(fetched_at) OVER history AS next_at
    FROM bike_status WHERE active IS NOT NULL
    WINDOW history AS (PARTITION BY bike_number ORDER BY fetched_at, snapshot_id))
LEFT JOIN bikes USING (bike_number)
WHERE NOT active GROUP BY bike_number, boardcomputer, spell
