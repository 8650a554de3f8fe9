-- uses: station_candidates AS neighbours, measured
SELECT b.place_uid, sum(a.n)::bigint AS sightings, count(DISTINCT a.bike_number) AS bikes,
    sum(a.n * distance_m) / sum(a.n) AS avg_distance_m
FROM (SELECT * FROM measured QUALIFY row_number() OVER (PARTITION BY a ORDER BY distance_m, b.place_uid) = 1)
WHERE distance_m <= 500 GROUP BY 1
