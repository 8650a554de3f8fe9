-- uses: judged_polls
SELECT snapshot_id, domain, fetched_at, strlen(payload)::int AS payload_bytes, country.domain AS country_domain,
    (SELECT count(*) FROM listed_cities WHERE snapshot_id = poll.snapshot_id)::int AS cities,
    (SELECT count(*) FROM listed_places WHERE snapshot_id = poll.snapshot_id AND place.spot)::int AS stations,
    (SELECT count(*) FROM listed_bikes WHERE snapshot_id = poll.snapshot_id)::int AS bikes,
    reject_reason
FROM judged_polls AS poll
