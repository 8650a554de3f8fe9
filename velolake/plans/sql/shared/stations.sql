SELECT * FROM places WHERE spot
