SELECT date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT bike_number) AS bikes_seen
FROM bike_status GROUP BY 1
