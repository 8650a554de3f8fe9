-- uses: listed_cities
SELECT snapshot_id, fetched_at, city.uid AS city_uid, unnest(city.places) AS place FROM listed_cities
