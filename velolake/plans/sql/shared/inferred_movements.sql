-- uses: displacements, known_stations
SELECT *,
    EXISTS (FROM known_stations WHERE place_uid = start_place_uid AND (since_id <= end_snapshot_id) IS NOT FALSE)
        AND EXISTS (FROM known_stations WHERE place_uid = end_place_uid AND (since_id <= end_snapshot_id) IS NOT FALSE)
        AS is_station_to_station
FROM displacements
WHERE distance_m >= 60
