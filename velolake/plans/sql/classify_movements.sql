-- uses: history_neighbours AS neighbours, classified_movements
SELECT * FROM classified_movements
