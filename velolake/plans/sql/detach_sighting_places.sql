-- uses: pseudo_stations
SELECT * REPLACE (if(place_uid IN (FROM pseudo_stations), NULL, place_uid) AS place_uid) FROM bike_status
