-- uses: stations
SELECT place_uid, date_trunc('hour', fetched_at) AS hour_start, name AS place, count(*) AS sightings,
    count(DISTINCT bike_number) AS bikes
FROM bike_status JOIN stations USING (place_uid) GROUP BY 1, 2, 3
