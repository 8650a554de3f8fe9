-- uses: pseudo_stations
SELECT * FROM place_status ANTI JOIN pseudo_stations USING (place_uid)
