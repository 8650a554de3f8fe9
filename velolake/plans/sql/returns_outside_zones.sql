-- uses: returns AS points, zone_hits
SELECT movement_id, bike_number, domain, end_fetched_at, end_place_uid, end_lat, end_lng, distance_m, at_station
FROM points ANTI JOIN zone_hits USING (domain, lat, lng)
WHERE domain IN (SELECT domain FROM current_zones WHERE geometry_type IN ('Polygon', 'MultiPolygon'))
