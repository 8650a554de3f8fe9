-- uses: vehicle_type_feeds
SELECT fetched_at, fetch_id, position, item ->> 'vehicle_type_id' AS vehicle_type_id, item ->> 'name' AS name,
    item ->> 'form_factor' AS form_factor, item ->> 'propulsion_type' AS propulsion_type,
    try_cast(item ->> 'max_range_meters' AS int) AS max_range_meters, item ->> '_description' AS description,
    try_cast(item ->> 'rider_capacity' AS int) AS rider_capacity, item ->> 'vehicle_image' AS vehicle_image
FROM (
    SELECT fetch_id, fetched_at, unnest(body -> '$.data.vehicle_types[*]') AS item,
        (generate_subscripts(body -> '$.data.vehicle_types[*]', 1) - 1)::int AS position
    FROM vehicle_type_feeds)
QUALIFY bool_and(vehicle_type_id IS NOT NULL) OVER (PARTITION BY fetch_id)
