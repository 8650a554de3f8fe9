-- uses: polled_arrivals AS arrivals, arrival_neighbours AS neighbours, stored_or_polled_stations AS known_stations
-- uses: classified_movements
SELECT * FROM classified_movements
