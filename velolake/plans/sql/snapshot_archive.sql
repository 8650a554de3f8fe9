-- uses: accepted_polls
SELECT snapshot_id, fetched_at, domain, 'live' AS source, payload AS raw_json FROM accepted_polls
