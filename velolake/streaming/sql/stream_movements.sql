-- uses: stored_arrivals AS arrivals, arrival_neighbours AS neighbours, classified_movements
SELECT * FROM classified_movements
