-- uses: domain_sightings
SELECT * FROM domain_sightings QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY domain)
UNION ALL
SELECT *, '*' FROM bike_status QUALIFY fetched_at = max(fetched_at) OVER ()
