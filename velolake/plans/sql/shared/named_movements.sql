SELECT bike_movement.*, origin.name AS start_place, target.name AS end_place,
    coalesce(origin.name, 'Free-floating') AS start_location, coalesce(target.name, 'Free-floating') AS end_location
FROM bike_movement
LEFT JOIN places AS origin ON origin.place_uid = start_place_uid
LEFT JOIN places AS target ON target.place_uid = end_place_uid
