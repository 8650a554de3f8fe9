-- uses: polled_stations
SELECT * EXCLUDE (snapshot_id, fetched_at, bike_types)
FROM (SELECT * FROM polled_stations UNION ALL BY NAME SELECT * FROM places)
QUALIFY row_number() OVER (PARTITION BY place_uid ORDER BY fetched_at DESC NULLS LAST, snapshot_id DESC) = 1
