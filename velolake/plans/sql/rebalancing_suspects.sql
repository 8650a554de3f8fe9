-- uses: named_movements
SELECT movement_id, bike_number, distance_m, duration_seconds, start_place, end_place, end_fetched_at
FROM named_movements WHERE distance_m >= 1500 AND duration_seconds <= 600
ORDER BY end_fetched_at DESC, movement_id LIMIT 50
