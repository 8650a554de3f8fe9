SELECT *, snapshot_id AS arrival FROM bike_status
