-- uses: current_zones
SELECT * EXCLUDE (geometry) FROM current_zones
