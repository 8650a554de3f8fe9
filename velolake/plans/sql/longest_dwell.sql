-- uses: history_neighbours AS neighbours, inferred_movements, last_status
SELECT bike_number, coalesce(name, 'Free-floating') AS location_name,
    round((epoch_us(fetched_at) - epoch_us(coalesce(moved_at, first_seen_at))) / 6e7)::bigint AS dwell_minutes
FROM last_status JOIN bikes USING (bike_number) LEFT JOIN places USING (place_uid)
LEFT JOIN (
    SELECT bike_number, max(end_fetched_at) AS moved_at
    FROM (SELECT * FROM inferred_movements UNION ALL BY NAME SELECT * FROM bike_movement) GROUP BY 1)
        USING (bike_number)
ORDER BY dwell_minutes DESC, bike_number LIMIT 20
