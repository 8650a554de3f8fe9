-- uses: pseudo_stations
SELECT movement_id, bike_number, start_snapshot_id, end_snapshot_id, start_fetched_at, end_fetched_at,
    if(start_place_uid IN (FROM pseudo_stations), NULL, start_place_uid) AS start_place_uid,
    if(end_place_uid IN (FROM pseudo_stations), NULL, end_place_uid) AS end_place_uid,
    start_lat, start_lng, end_lat, end_lng, distance_m, duration_seconds, is_station_to_station, confidence
FROM bike_movement WHERE distance_m >= 60
