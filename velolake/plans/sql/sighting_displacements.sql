-- uses: history_neighbours AS neighbours, displacements
SELECT * FROM displacements WHERE distance_m IS NOT NULL
