-- uses: polled_countries
SELECT * EXCLUDE (snapshot_id, fetched_at) FROM polled_countries
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, snapshot_id DESC) = 1
