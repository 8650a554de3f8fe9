-- uses: pseudo_stations
SELECT (SELECT count(*) FROM pseudo_stations) AS pseudo_stations,
    count(*) FILTER (coalesce(distance_m, 0) < 60) AS short_movements,
    (SELECT count(*) FROM bike_status SEMI JOIN pseudo_stations USING (place_uid)) AS sightings_at_pseudo_stations,
    (SELECT count(*) FROM place_status SEMI JOIN pseudo_stations USING (place_uid)) AS status_rows_of_pseudo_stations,
    count(*) FILTER (start_place_uid IN (FROM pseudo_stations))
        + count(*) FILTER (nullif(end_place_uid, start_place_uid) IN (FROM pseudo_stations))
        AS movements_at_pseudo_stations
FROM bike_movement
