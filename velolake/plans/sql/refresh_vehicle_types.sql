-- uses: merged_vehicle_types
SELECT * FROM merged_vehicle_types
