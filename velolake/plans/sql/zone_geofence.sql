-- uses: domain_sightings AS points, zone_hits
SELECT zone_id, zone_type, count(bike_number) AS sightings,
    count(bike_number) FILTER (place_uid IS NULL) AS free_floating_sightings, count(DISTINCT bike_number) AS bikes
FROM current_zones LEFT JOIN (SELECT * FROM zone_hits JOIN points USING (domain, lat, lng)) USING (zone_id)
WHERE geometry_type IN ('Polygon', 'MultiPolygon') GROUP BY 1, 2
