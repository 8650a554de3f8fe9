SELECT date_trunc('hour', end_fetched_at) AS hour_start, count(*) AS trips, avg(distance_m) AS avg_distance_m,
    avg(duration_seconds) / 60 AS avg_duration_min
FROM bike_movement GROUP BY ALL
