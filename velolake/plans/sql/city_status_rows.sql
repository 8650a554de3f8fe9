-- uses: accepted_polls
SELECT snapshot_id, fetched_at, city.uid AS city_uid, city.booked_bikes, city.set_point_bikes, city.available_bikes,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(city.bike_types))], ','), '')
        AS bike_types
FROM listed_cities SEMI JOIN accepted_polls USING (snapshot_id)
