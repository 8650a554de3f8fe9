-- uses: listed_bikes
SELECT *, CASE
    WHEN NOT readable THEN 'bad_json'
    WHEN country.domain IS NULL THEN 'no_country'
    WHEN snapshot_id IN (SELECT snapshot_id FROM listed_cities GROUP BY 1 HAVING count(*) > count(DISTINCT city.uid))
        THEN 'bad_city'
    WHEN snapshot_id IN (
        SELECT snapshot_id FROM listed_places WHERE place.spot GROUP BY 1 HAVING count(*) > count(DISTINCT place.uid))
        THEN 'bad_station'
    WHEN snapshot_id IN (SELECT snapshot_id FROM listed_bikes GROUP BY 1 HAVING count(*) > count(DISTINCT bike.number))
        THEN 'repeated_bike'
    END AS reject_reason
FROM parsed_polls
