SELECT table_name, time_bucket(INTERVAL 15 MINUTES, moment) AS quarter_start, count(*) AS row_count,
    count(DISTINCT entity) AS entities, min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT 'snapshots' AS table_name, fetched_at AS moment, domain AS entity FROM snapshots
    UNION ALL SELECT 'city_status', fetched_at, city_uid::text FROM city_status
    UNION ALL SELECT 'place_status', fetched_at, place_uid::text FROM place_status
    UNION ALL SELECT 'bike_status', fetched_at, bike_number FROM bike_status
    UNION ALL SELECT 'bike_movement', end_fetched_at, bike_number FROM bike_movement)
GROUP BY 1, 2
