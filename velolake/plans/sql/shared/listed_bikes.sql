-- uses: listed_places
SELECT * FROM (
    SELECT snapshot_id, fetched_at, CASE WHEN place.spot THEN place.uid END AS place_uid,
        place.lat + 0 * place.lng AS lat, place.lng + 0 * place.lat AS lng, unnest(place.bike_list) AS bike
    FROM listed_places)
WHERE bike.number <> ''
