SELECT table_name, strftime(fetched_at, '%Y%m') AS month_key, count(*) AS row_count,
    count(DISTINCT snapshot_id) AS snapshot_count, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT 'snapshots' AS table_name, snapshot_id, fetched_at FROM snapshots
    UNION ALL SELECT 'city_status', snapshot_id, fetched_at FROM city_status
    UNION ALL SELECT 'place_status', snapshot_id, fetched_at FROM place_status
    UNION ALL SELECT 'bike_status', snapshot_id, fetched_at FROM bike_status)
GROUP BY 1, 2
