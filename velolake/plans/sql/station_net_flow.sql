SELECT *, ends - starts AS net
FROM (
    SELECT place_uid, name AS place,
        (SELECT count(*) FROM bike_movement WHERE start_place_uid = place_uid) AS starts,
        (SELECT count(*) FROM bike_movement WHERE end_place_uid = place_uid) AS ends
    FROM places)
ORDER BY net DESC, place_uid LIMIT 20
