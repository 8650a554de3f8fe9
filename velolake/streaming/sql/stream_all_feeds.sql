-- uses: current_zones, registered_types, merged_vehicle_types, merged_bikes
SELECT 'zone' AS kind, zone_id AS entry_id, name, zone_type AS category, vertices FROM current_zones
UNION ALL BY NAME
SELECT 'vehicle_type' AS kind, vehicle_type_id AS entry_id, name, form_factor AS category, max_range_meters,
    (SELECT count(*) FROM merged_bikes WHERE bike_type_id = vehicle_type_id) AS bikes
FROM (SELECT * FROM registered_types FULL JOIN merged_vehicle_types USING (vehicle_type_id))
