SELECT '{"type":"LineString","coordinates":[[' || n[1] || ',' || n[2] || '],[' || n[3] || ',' || n[4] || ']]}'
    AS geojson,
    count(*) AS trips
FROM (
    SELECT [regexp_replace(rtrim(rtrim(printf('%.9f', degrees), '0'), '.'), '^-0$', '0')
        FOR degrees IN [start_lng, start_lat, end_lng, end_lat]] AS n
    FROM bike_movement)
WHERE geojson IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100
