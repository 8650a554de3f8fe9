SELECT hour(fetched_at)::int AS hour_of_day, count(DISTINCT bike_number) AS bikes_seen FROM bike_status GROUP BY ALL
