-- uses: inferred_movements
SELECT *,
    CASE WHEN is_station_to_station THEN 100 WHEN start_place_uid <> end_place_uid THEN 75 ELSE 60 END AS confidence,
    if(is_station_to_station AND start_place_uid <> end_place_uid, 'station_change',
        'coordinate_change') AS movement_reason
FROM inferred_movements
