-- uses: accepted_polls
SELECT snapshot_id, fetched_at, bike.number AS bike_number, place_uid, bike.active, bike.state, bike.pedelec_battery,
    bike.battery_pack.percentage AS battery_pack_pct, bike.battery_pack.estimated_range_km AS battery_range_km, lat, lng
FROM listed_bikes SEMI JOIN accepted_polls USING (snapshot_id)
