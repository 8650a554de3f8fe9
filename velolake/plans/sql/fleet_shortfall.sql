SELECT city_uid, date_trunc('day', fetched_at) AS day_start, count(*) AS polls,
    count(*) FILTER (available_bikes < 0.75 * set_point_bikes) AS low_polls,
    avg(set_point_bikes) AS avg_target, avg(available_bikes) AS avg_available,
    max(greatest(set_point_bikes - available_bikes, 0))::bigint AS worst_shortfall, name AS city_name
FROM city_status LEFT JOIN cities USING (city_uid)
WHERE set_point_bikes > 0 AND available_bikes IS NOT NULL GROUP BY ALL
