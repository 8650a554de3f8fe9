-- uses: named_movements
SELECT start_location, end_location, count(*) AS trips,
    round(avg(distance_m))::int AS avg_distance_m, round(avg(duration_seconds))::int AS avg_duration_s
FROM named_movements WHERE distance_m >= 60 GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 50
