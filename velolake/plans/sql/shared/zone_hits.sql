-- uses: current_zones
-- Each position of `points` with the zones of its domain that hold it, by testing it against every edge.
WITH polygons AS (
    SELECT zone_id, domain, unnest(parts) AS rings, generate_subscripts(parts, 1) AS polygon_no
    FROM (
        SELECT *, CASE geometry_type
            WHEN 'Polygon' THEN [try_cast(geometry -> 'coordinates' AS double[][][])]
            WHEN 'MultiPolygon' THEN try_cast(geometry -> 'coordinates' AS double[][][][]) END AS parts
        FROM current_zones)),
edges AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS p, unnest(list_append(ring[2:], ring[1])) AS q
    FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons)),
in_rings AS (
    SELECT domain, lat, lng, zone_id, polygon_no, ring_no
    FROM (SELECT DISTINCT domain, lat, lng FROM points) JOIN edges USING (domain)
    WHERE (p[1] > lng) <> (q[1] > lng) AND lat < p[2] + (q[2] - p[2]) * (lng - p[1]) / nullif(q[1] - p[1], 0)
    GROUP BY ALL HAVING count(*) & 1 = 1)
SELECT DISTINCT domain, lat, lng, zone_id FROM in_rings GROUP BY domain, lat, lng, zone_id, polygon_no
HAVING list(ring_no) = [1]
