-- uses: latest_sightings, latest_city_rows
SELECT *, greatest(bikes_listed - available_bikes - reserved_bikes, 0) AS bikes_in_use
FROM (
    SELECT domain,
        (SELECT count(DISTINCT bike_number) FROM latest_sightings WHERE domain = network.domain) AS bikes_listed,
        (SELECT coalesce(sum(available_bikes), 0) FROM latest_city_rows WHERE domain = network.domain)::bigint
            AS available_bikes,
        (SELECT coalesce(sum(booked_bikes), 0) FROM latest_city_rows WHERE domain = network.domain)::bigint
            AS reserved_bikes,
        (SELECT count(*) FROM latest_sightings WHERE domain = network.domain AND NOT active) AS inactive_bikes
    FROM (SELECT domain FROM snapshots UNION SELECT '*') AS network)
