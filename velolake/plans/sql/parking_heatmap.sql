SELECT round_even(end_lat / 1e-3, 0)::bigint AS cell_lat, round_even(end_lng / 1e-3, 0)::bigint AS cell_lng,
    cell_lat * 1e-3 AS latitude, cell_lng * 1e-3 AS longitude, count(*) AS parking_events
FROM bike_movement WHERE end_lat IS NOT NULL AND end_lng IS NOT NULL GROUP BY 1, 2
