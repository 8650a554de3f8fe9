-- uses: stations
SELECT snapshot_id, place_uid, place_status.fetched_at, bikes AS reported_bikes, count(bike_number) AS listed_bikes,
    reported_bikes - listed_bikes AS difference
FROM place_status SEMI JOIN stations USING (place_uid) LEFT JOIN bike_status USING (snapshot_id, place_uid)
GROUP BY 1, 2, 3, 4 HAVING difference <> 0
