SELECT if(grouping(domain) = 1, '*', domain) AS domain, count(*) AS city_rows,
    round(100 * sum(booked_bikes) / nullif(count(booked_bikes), 0)) / 100 AS booked_avg,
    coalesce(max(booked_bikes), 0) AS booked_max,
    coalesce(round(10000 * count(*) FILTER (booked_bikes > 0) / nullif(count(*), 0)) / 100, 0) AS booked_share
FROM city_status LEFT JOIN snapshots USING (snapshot_id)
WHERE city_status.fetched_at >= timestamptz '2025-06-03 07:30:00+00'
GROUP BY ROLLUP (snapshots.domain) HAVING grouping(snapshots.domain) = 1 OR snapshots.domain IS NOT NULL
