-- uses: accepted_polls
SELECT snapshot_id, fetched_at, country.domain, country.name, country.country AS country_code, country.country_name,
    country.timezone, country.currency, country.hotline, country.email, country.website, country.terms, country.policy,
    country.pricing, country.system_operator_address AS operator_address, country.country_calling_code
FROM accepted_polls
