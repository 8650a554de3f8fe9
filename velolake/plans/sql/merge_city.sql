-- uses: polled_cities
SELECT * EXCLUDE (snapshot_id, fetched_at)
FROM (SELECT * FROM polled_cities UNION ALL BY NAME SELECT * EXCLUDE (bounds), bounds.* FROM cities)
QUALIFY row_number() OVER (PARTITION BY city_uid ORDER BY fetched_at DESC NULLS LAST, snapshot_id DESC) = 1
