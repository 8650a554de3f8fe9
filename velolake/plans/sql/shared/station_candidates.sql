-- uses: domain_sightings, stations
-- Free-floating sightings with every station of their network that is within about a kilometre north or south.
SELECT sighting AS a, {'place_uid': site.place_uid, 'lat': site.lat, 'lng': site.lng} AS b
FROM (SELECT domain, bike_number, lat, lng, count(*) AS n FROM domain_sightings
    WHERE place_uid IS NULL GROUP BY ALL) AS sighting
JOIN cities USING (domain) JOIN stations AS site USING (city_uid)
WHERE abs(sighting.lat - site.lat) < 0.01
