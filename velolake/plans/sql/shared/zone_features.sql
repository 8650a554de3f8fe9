SELECT * FROM (
    SELECT fetch_id, position,
        list_filter(
            [feature -> 'id', feature -> '$.properties.flexzoneId', feature -> '$.properties.name'],
            lambda id: id::text NOT IN ('null', 'false', '0', '""', '[]', '{}'))[1] ->> '$' AS zone_id,
        domain, city_uid, source AS zone_source,
        coalesce(nullif(feature ->> '$.properties.type', ''), feature ->> '$.properties.category') AS zone_type,
        feature ->> '$.properties.name' AS name, feature ->> '$.geometry.type' AS geometry_type,
        (len(regexp_extract_all(feature ->> '$.geometry.coordinates', '[-+.0-9eE]+')) // 2)::int AS vertices,
        fetched_at, feature -> 'geometry' AS geometry
    FROM (
        SELECT *, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::int AS position
        FROM (
            SELECT DISTINCT * EXCLUDE (payload), try_cast(payload AS json) -> '$.features[*]' AS features
            FROM meta_feeds WHERE source IN ('zone-service', 'flexzone'))))
WHERE zone_id IS NOT NULL AND len(json_keys(geometry)) > 0
