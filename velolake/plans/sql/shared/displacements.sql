-- uses: measured
SELECT b.bike_number, a.snapshot_id AS start_snapshot_id, b.snapshot_id AS end_snapshot_id,
    a.fetched_at AS start_fetched_at, b.fetched_at AS end_fetched_at,
    a.place_uid AS start_place_uid, b.place_uid AS end_place_uid,
    a.lat AS start_lat, a.lng AS start_lng, b.lat AS end_lat, b.lng AS end_lng, distance_m,
    ((greatest(epoch_us(b.fetched_at) - epoch_us(a.fetched_at), 0) + 500000) // 1000000)::int AS duration_seconds
FROM measured
