-- Each stored sighting `b` with the bike's sighting `a` before it in time.
SELECT lag(sighting) OVER (PARTITION BY bike_number ORDER BY fetched_at, snapshot_id) AS a, sighting AS b
FROM bike_status AS sighting
