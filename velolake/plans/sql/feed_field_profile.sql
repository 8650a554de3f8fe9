WITH country AS (
    SELECT * EXCLUDE (payload), try_cast(payload AS json) -> '$.countries[0]' AS item
    FROM (SELECT DISTINCT * FROM live_polls)),
city AS (SELECT * EXCLUDE (item), unnest(country.item -> '$.cities[*]') AS item FROM country),
place AS (SELECT * EXCLUDE (item), unnest(city.item -> '$.places[*]') AS item FROM city),
bike AS (SELECT * EXCLUDE (item), unnest(place.item -> '$.bike_list[*]') AS item FROM place),
visited AS (
    SELECT *, count(*) OVER (PARTITION BY domain, level) AS objects
    FROM (
        SELECT *, 'country' AS level FROM country
        UNION ALL SELECT *, 'city' FROM city
        UNION ALL SELECT *, 'place' FROM place
        UNION ALL SELECT *, 'bike' FROM bike
        UNION ALL SELECT * EXCLUDE (item), item -> '$.battery_pack', 'battery_pack' FROM bike)
    WHERE json_type(item) = 'OBJECT')
SELECT domain, level, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(coalesce(kind, 'NULL')) END AS json_type,
    count(*) AS occurrences, any_value(objects) AS objects, count(DISTINCT snapshot_id) AS polls,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM (SELECT * EXCLUDE (item), unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM visited)
GROUP BY 1, 2, 3, 4
