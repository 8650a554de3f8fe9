-- uses: polled_bikes
SELECT * REPLACE (if(lock_types IS NULL, NULL, coalesce(array_to_string(lock_types, ','), '')) AS lock_types)
FROM polled_bikes
