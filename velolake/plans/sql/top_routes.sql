-- uses: history_neighbours AS neighbours, inferred_movements
SELECT coalesce((SELECT name FROM places WHERE place_uid = start_place_uid), 'Free-floating') AS start_location,
    coalesce((SELECT name FROM places WHERE place_uid = end_place_uid), 'Free-floating') AS end_location,
    count(*) AS trips, round(avg(distance_m))::int AS avg_distance_m,
    round(avg(duration_seconds))::int AS avg_duration_s
FROM inferred_movements GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
