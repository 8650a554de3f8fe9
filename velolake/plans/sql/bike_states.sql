-- uses: latest_sightings
SELECT domain, coalesce(state, 'unknown') AS state, count(*) AS bikes FROM latest_sightings GROUP BY 1, 2
