-- uses: polled_bikes
SELECT vehicle_type_id, NOT EXISTS (SELECT 1 FROM bikes WHERE bike_type_id = vehicle_type_id) AS is_new
FROM (
    SELECT bike_type_id AS vehicle_type_id FROM bikes WHERE bike_type_id IS NOT NULL
    UNION SELECT bike_type_id FROM polled_bikes WHERE bike_type_id <> '')
