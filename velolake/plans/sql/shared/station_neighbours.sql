-- uses: polled_stations
SELECT lag(listing) OVER (PARTITION BY place_uid ORDER BY fetched_at, snapshot_id) AS a, listing AS b
FROM (SELECT place_uid, snapshot_id, fetched_at, name, city_uid, bike_racks, lat, lng FROM polled_stations) AS listing
