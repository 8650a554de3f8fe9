-- uses: polled_stations
SELECT snapshot_id, fetched_at, place_uid, booked_bikes, bikes, bikes_available_to_rent, bike_racks, free_racks,
    special_racks, free_special_racks,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(bike_types))], ','),
        '') AS bike_types
FROM polled_stations
