SELECT bike_number, bike_type_id, count(movement_id) AS trips, coalesce(sum(distance_m), 0)::bigint AS total_distance_m,
    coalesce(sum(duration_seconds), 0)::bigint AS total_duration_s, count(DISTINCT end_fetched_at::date) AS days_ridden,
    max(end_fetched_at) AS last_trip_at, rank() OVER (PARTITION BY bike_type_id ORDER BY trips DESC) AS rank_in_type
FROM bikes LEFT JOIN (SELECT * FROM bike_movement WHERE distance_m >= 60) USING (bike_number)
GROUP BY 1, 2
