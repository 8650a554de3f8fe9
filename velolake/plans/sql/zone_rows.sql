-- uses: zone_features
SELECT * EXCLUDE (geometry) FROM zone_features
