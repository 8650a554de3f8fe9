-- uses: zone_features
SELECT * EXCLUDE (fetch_id, position) FROM zone_features
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
