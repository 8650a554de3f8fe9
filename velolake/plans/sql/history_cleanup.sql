-- uses: pseudo_stations, last_status
WITH fates (table_name, stays, cleared) AS (
    SELECT 'places', spot, 0 FROM places
    UNION ALL SELECT 'place_status', place_uid NOT IN (FROM pseudo_stations), 0 FROM place_status
    UNION ALL SELECT 'bike_status', true, if(place_uid IN (FROM pseudo_stations), 1, 0) FROM bike_status
    UNION ALL SELECT 'bike_last_status', true, if(place_uid IN (FROM pseudo_stations), 1, 0) FROM last_status
    UNION ALL SELECT 'bike_movement', distance_m >= 60,
        if(start_place_uid IN (FROM pseudo_stations), 1, 0) + if(end_place_uid IN (FROM pseudo_stations), 1, 0)
    FROM bike_movement)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    sum(if(stays, cleared, 0))::bigint AS references_cleared, 0::bigint AS violations
FROM fates GROUP BY 1
