-- uses: history_neighbours AS neighbours, classified_movements
SELECT * FROM classified_movements ANTI JOIN bike_movement USING (bike_number, start_snapshot_id, end_snapshot_id)
