-- uses: named_movements
SELECT movement_id, bike_number, start_fetched_at, end_fetched_at, start_location, end_location, distance_m,
    duration_seconds, confidence
FROM named_movements WHERE distance_m >= 60 ORDER BY end_fetched_at DESC, movement_id LIMIT 100
