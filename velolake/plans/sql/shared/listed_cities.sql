-- uses: parsed_polls
SELECT snapshot_id, fetched_at, domain, country.domain AS country_domain, unnest(country.cities) AS city
FROM parsed_polls
