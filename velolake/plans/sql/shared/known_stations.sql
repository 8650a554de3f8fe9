SELECT place_uid, NULL::bigint AS since_id FROM places WHERE spot
