-- uses: pseudo_stations
SELECT (SELECT count(*) FROM pseudo_stations) AS legacy_places,
    (SELECT count(*) FROM place_status SEMI JOIN pseudo_stations USING (place_uid)) AS legacy_place_status_rows,
    (SELECT count(*) FROM bike_status SEMI JOIN pseudo_stations USING (place_uid)) AS bike_status_references_to_clear,
    count(*) FILTER (start_place_uid IN (FROM pseudo_stations)) AS movement_start_references_to_clear,
    count(*) FILTER (end_place_uid IN (FROM pseudo_stations)) AS movement_end_references_to_clear,
    count(*) FILTER (coalesce(distance_m, 0) < 60) AS movements_below_threshold
FROM bike_movement
