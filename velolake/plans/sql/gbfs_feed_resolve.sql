-- uses: described_vehicle_types
SELECT fetch_id, domain, source, url, fetched_at, json_array_length(body, '$.data.vehicle_types')::int AS items, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN items IS NULL THEN 'no_items'
    WHEN items > 0 AND fetch_id NOT IN (SELECT fetch_id FROM described_vehicle_types) THEN 'item_without_id'
    END AS skip_reason
FROM vehicle_type_feeds
