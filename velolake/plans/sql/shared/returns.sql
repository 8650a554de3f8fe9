-- uses: last_status
SELECT *, end_lat AS lat, end_lng AS lng,
    coalesce(
        (SELECT domain FROM snapshots WHERE snapshot_id = ride.end_snapshot_id),
        (SELECT domain FROM last_status JOIN snapshots USING (snapshot_id) WHERE bike_number = ride.bike_number),
        (SELECT domain FROM places JOIN cities USING (city_uid) WHERE place_uid = ride.end_place_uid),
        (SELECT domain FROM places JOIN cities USING (city_uid) WHERE place_uid = ride.start_place_uid)
    ) AS domain,
    EXISTS (SELECT 1 FROM places WHERE spot AND place_uid = ride.end_place_uid) AS at_station
FROM bike_movement AS ride
WHERE distance_m >= 60 AND end_lat IS NOT NULL AND end_lng IS NOT NULL
