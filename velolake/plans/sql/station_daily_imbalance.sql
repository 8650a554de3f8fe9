-- uses: stations
SELECT place_uid, day_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
    arrivals - departures AS net,
    greatest(-min(balance), 0)::bigint AS bikes_needed, greatest(max(balance), 0)::bigint AS racks_needed
FROM (
    SELECT *, date_trunc('day', moment) AS day_start,
        sum(change) OVER (PARTITION BY place_uid, day_start ORDER BY moment) AS balance
    FROM (
        SELECT unnest([start_place_uid, end_place_uid]) AS place_uid,
            unnest([start_fetched_at, end_fetched_at]) AS moment,
            unnest([-1, 1]) AS change
        FROM bike_movement WHERE distance_m >= 60)
    SEMI JOIN stations USING (place_uid))
GROUP BY 1, 2
