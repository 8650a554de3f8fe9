-- uses: accepted_polls
SELECT snapshot_id, fetched_at, bike.number AS bike_number, bike.boardcomputer, bike.bike_type AS bike_type_id,
    bike.electric_lock, bike.lock_types
FROM listed_bikes SEMI JOIN accepted_polls USING (snapshot_id)
