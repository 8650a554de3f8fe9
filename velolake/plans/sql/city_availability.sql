SELECT date_trunc('hour', fetched_at) AS hour_start, name AS city_name, avg(available_bikes) AS avg_available
FROM city_status JOIN cities USING (city_uid) GROUP BY ALL
