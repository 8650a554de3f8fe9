-- Each row `b` of `arrivals` with the bike's status `a` when it arrived: the last arrival that set a new latest time.
SELECT last_value(CASE WHEN advances THEN sighting END IGNORE NULLS) OVER (
        PARTITION BY sighting.bike_number ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
    sighting AS b
FROM (
    SELECT sighting, arrival,
        coalesce(fetched_at > max(fetched_at) OVER (
            PARTITION BY bike_number ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            true) AS advances
    FROM arrivals AS sighting)
