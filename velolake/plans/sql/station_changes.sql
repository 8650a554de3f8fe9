-- uses: station_neighbours AS neighbours, measured
SELECT b.place_uid, b.snapshot_id, b.fetched_at, distance_m AS moved_m, a.name AS old_name, b.name AS new_name,
    a.city_uid AS old_city_uid, b.city_uid AS new_city_uid,
    a.bike_racks AS old_bike_racks, b.bike_racks AS new_bike_racks,
    a.lat AS old_lat, b.lat AS new_lat, a.lng AS old_lng, b.lng AS new_lng
FROM (FROM neighbours LEFT JOIN measured USING (a, b))
WHERE a IS NOT NULL AND (old_name, old_city_uid, old_bike_racks, old_lat, old_lng)
    IS DISTINCT FROM (new_name, new_city_uid, new_bike_racks, new_lat, new_lng)
