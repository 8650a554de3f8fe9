-- uses: described_vehicle_types
SELECT * EXCLUDE (fetched_at) FROM described_vehicle_types
