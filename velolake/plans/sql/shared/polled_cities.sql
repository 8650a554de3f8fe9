-- uses: accepted_polls
SELECT snapshot_id, fetched_at, city.uid AS city_uid,
    list_filter([city.domain, country_domain, domain], lambda name: name <> '')[1] AS domain,
    city.name, city.alias, city.lat, city.lng, city.zoom,
    box[1] AS min_lng, box[2] AS min_lat, box[3] AS max_lng, box[4] AS max_lat,
    nullif(city.refresh_rate, 0) AS refresh_rate_ms, city.website, city.return_to_official_only
FROM (
    SELECT *,
        [city.bounds.south_west.lng, city.bounds.south_west.lat, city.bounds.north_east.lng, city.bounds.north_east.lat]
            AS corners,
        CASE WHEN list_count(corners) = 4 THEN corners END AS box
    FROM listed_cities SEMI JOIN accepted_polls USING (snapshot_id))
