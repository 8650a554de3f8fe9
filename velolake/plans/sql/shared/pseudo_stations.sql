SELECT place_uid FROM places WHERE spot IS NOT TRUE
