SELECT (1000 * greatest(least(floor(distance_m / 1000), 10), -1))::int AS distance_m, count(*) AS trips
FROM bike_movement WHERE bike_movement.distance_m IS NOT NULL GROUP BY 1
