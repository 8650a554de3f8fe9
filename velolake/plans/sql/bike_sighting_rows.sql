-- uses: polled_sightings
SELECT * FROM polled_sightings
