SELECT (300 * greatest(least(floor(duration_seconds / 300), 12), -1))::int AS duration_s, count(*) AS trips
FROM bike_movement WHERE duration_seconds IS NOT NULL GROUP BY 1
