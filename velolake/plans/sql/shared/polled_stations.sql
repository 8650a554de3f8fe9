-- uses: accepted_polls
SELECT snapshot_id, fetched_at, place.uid AS place_uid, city_uid, place.* EXCLUDE (uid, bike_list)
FROM listed_places SEMI JOIN accepted_polls USING (snapshot_id)
WHERE place.spot
