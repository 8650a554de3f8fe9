-- uses: polled_bikes
SELECT * REPLACE (if(lock_types IS NULL, NULL, coalesce(array_to_string(lock_types, ','), '')) AS lock_types)
FROM (
    SELECT bike_number,
        any_value(COLUMNS('boardcomputer|bike_type_id|electric_lock|lock_types')
            ORDER BY fetched_at DESC NULLS LAST, snapshot_id DESC),
        min(coalesce(fetched_at, first_seen_at)) AS first_seen_at,
        max(coalesce(fetched_at, last_seen_at)) AS last_seen_at
    FROM (SELECT * FROM polled_bikes UNION ALL BY NAME SELECT * FROM bikes)
    GROUP BY bike_number)
