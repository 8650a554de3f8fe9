SELECT window_end, count(DISTINCT bike_number) AS active_bikes
FROM (SELECT bike_number, time_bucket(INTERVAL 5 MINUTES, fetched_at) + to_minutes(unnest([5, 10, 15])) AS window_end
    FROM bike_status)
GROUP BY 1
