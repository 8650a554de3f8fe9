-- uses: last_status, polled_sightings
SELECT *, [0, snapshot_id] AS arrival FROM last_status
UNION ALL BY NAME
SELECT *, [1, snapshot_id] AS arrival FROM polled_sightings
