-- uses: described_vehicle_types
SELECT vehicle_type_id,
    any_value(COLUMNS(* EXCLUDE (vehicle_type_id, fetched_at, fetch_id, position))
        ORDER BY fetched_at DESC, fetch_id DESC, position DESC)
FROM described_vehicle_types GROUP BY vehicle_type_id
