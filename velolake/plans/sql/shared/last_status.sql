SELECT * FROM bike_status
QUALIFY row_number() OVER (PARTITION BY bike_number ORDER BY fetched_at DESC, snapshot_id) = 1
