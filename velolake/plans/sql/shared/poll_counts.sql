-- uses: polled_cities, polled_movements
SELECT snapshot_id, domain, fetched_at,
    (SELECT count(*) FROM polled_cities WHERE snapshot_id = poll.snapshot_id) AS cities,
    (SELECT count(*) FROM polled_stations WHERE snapshot_id = poll.snapshot_id) AS places,
    (SELECT count(*) FROM polled_sightings WHERE snapshot_id = poll.snapshot_id) AS bikes,
    (SELECT count(*) FROM polled_movements WHERE end_snapshot_id = poll.snapshot_id) AS movements
FROM accepted_polls AS poll
