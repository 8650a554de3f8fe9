-- uses: polled_stations
SELECT place_uid, NULL::bigint AS since_id FROM places WHERE spot
UNION ALL SELECT place_uid, min(snapshot_id) FROM polled_stations GROUP BY 1
