-- uses: fleet_status
SELECT (SELECT count(*) FROM bikes) AS total_bikes,
    (SELECT count(DISTINCT bike_number) FROM bike_status WHERE fetched_at >= timestamptz '2025-06-03 07:45:00+00')
        AS active_bikes,
    (SELECT count(*) FROM places WHERE spot) AS official_stations,
    (SELECT round((epoch_us(timestamptz '2025-06-03 08:00:00+00') - epoch_us(max(fetched_at))) / 1e6)
        FROM snapshots)::bigint
        AS last_snapshot_age_s,
    (SELECT count(*) FROM bike_movement) AS trips_total,
    reserved_bikes, available_bikes, bikes_in_use, inactive_bikes
FROM fleet_status WHERE domain = '*'
