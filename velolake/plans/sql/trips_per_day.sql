SELECT date_trunc('day', end_fetched_at) AS day_start, count(*) AS trips FROM bike_movement GROUP BY ALL
