WITH referring AS (
    UNPIVOT (
        SELECT 'places' AS table_name, city_uid::text AS city_uid FROM places
        UNION ALL BY NAME SELECT 'city_status' AS table_name, COLUMNS('_id$|_uid$')::text FROM city_status
        UNION ALL BY NAME SELECT 'place_status' AS table_name, COLUMNS('_id$|_uid$')::text FROM place_status
        UNION ALL BY NAME SELECT 'bike_status' AS table_name, COLUMNS('_id$|_uid$|number')::text FROM bike_status
        UNION ALL BY NAME SELECT 'bike_movement' AS table_name, COLUMNS('snapshot|_uid$|number')::text
            FROM bike_movement)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value),
known (key_name, known_value) AS (
    SELECT 'snapshot_id', snapshot_id::text FROM snapshots
    UNION ALL SELECT 'city_uid', city_uid::text FROM cities
    UNION ALL SELECT 'place_uid', place_uid::text FROM places
    UNION ALL SELECT 'bike_number', bike_number FROM bikes)
SELECT table_name, column_name, count(*) AS rows_checked, count(*) FILTER (known_value IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (known_value IS NULL) AS orphan_values
FROM referring LEFT JOIN known ON key_name = regexp_replace(column_name, '^(start|end)_', '') AND known_value = value
GROUP BY 1, 2
