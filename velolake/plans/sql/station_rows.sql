-- uses: polled_stations
SELECT * EXCLUDE (bike_types) FROM polled_stations
