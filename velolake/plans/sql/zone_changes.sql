-- uses: zone_features
WITH documents AS (
    SELECT *, lag(fetch_id) OVER (PARTITION BY domain, city_uid, source ORDER BY fetched_at, fetch_id) AS previous_id
    FROM (
        SELECT DISTINCT * EXCLUDE (payload), try_cast(payload AS json) -> '$.features' AS features
        FROM meta_feeds WHERE source IN ('zone-service', 'flexzone'))
    WHERE json_type(features) = 'ARRAY'),
listed AS (
    SELECT fetch_id, zone_id, zone_type, name, vertices, features -> position AS feature
    FROM zone_features JOIN documents USING (fetch_id)
    QUALIFY position = max(position) OVER (PARTITION BY fetch_id, zone_id)),
-- A JSON value is compared as the sorted list of its paths and what lies at each.
zones AS (
    SELECT fetch_id, zone_id, zone_type, name, vertices,
        list(part ORDER BY part) FILTER (part LIKE '$.geometry%') AS geometry,
        coalesce(list(part ORDER BY part) FILTER (part LIKE '$.properties%'), ['$.properties null']) AS properties
    FROM (
        SELECT listed.*, tree.fullkey || ' ' || CASE
            WHEN tree.type IN ('OBJECT', 'ARRAY') THEN tree.type
            WHEN tree.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (tree.value::double + 0)::text
            ELSE coalesce(tree.value::text, 'null') END AS part
        FROM listed, json_tree(feature) AS tree)
    GROUP BY ALL),
compared AS (
    SELECT coalesce(newer.fetch_id, older.next_id) AS fetch_id, coalesce(newer.zone_id, older.zone_id) AS zone_id,
        CASE WHEN older.zone_id IS NULL THEN 'added' WHEN newer.zone_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        newer.geometry <> older.geometry AS geometry_changed,
        newer.properties <> older.properties AS properties_changed,
        if(newer.zone_id IS NULL, older.zone_type, newer.zone_type) AS zone_type,
        if(newer.zone_id IS NULL, older.name, newer.name) AS name, coalesce(newer.vertices, older.vertices) AS vertices
    FROM zones AS newer
    FULL JOIN (SELECT zones.*, documents.fetch_id AS next_id FROM zones JOIN documents ON zones.fetch_id = previous_id)
        AS older ON newer.fetch_id = older.next_id AND newer.zone_id = older.zone_id)
SELECT fetch_id, zone_id, change_kind, domain, city_uid, source AS zone_source, fetched_at, geometry_changed,
    properties_changed, zone_type, name, vertices
FROM compared JOIN documents USING (fetch_id)
WHERE change_kind <> 'changed' OR geometry_changed OR properties_changed
