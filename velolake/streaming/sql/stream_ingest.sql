-- uses: poll_counts
SELECT domain, count(loaded.snapshot_id) AS accepted, count(reject_reason) AS rejected,
    coalesce(sum(cities), 0)::bigint AS city_rows, coalesce(sum(places), 0)::bigint AS station_rows,
    coalesce(sum(bikes), 0)::bigint AS sightings, coalesce(sum(movements), 0)::bigint AS movements,
    count(*) FILTER (loaded.fetched_at >= known_until + INTERVAL 91 SECONDS) AS gaps,
    max(loaded.fetched_at) AS last_fetched_at
FROM judged_polls
LEFT JOIN (
    SELECT *, greatest(
        (SELECT max(fetched_at) FROM snapshots WHERE domain = poll.domain),
        (SELECT max(fetched_at) FROM accepted_polls WHERE domain = poll.domain AND snapshot_id < poll.snapshot_id)
    ) AS known_until
    FROM poll_counts AS poll) AS loaded USING (snapshot_id, domain)
GROUP BY 1
