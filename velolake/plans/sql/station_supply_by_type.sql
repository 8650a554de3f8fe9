-- uses: stations
SELECT place_uid, bike_type_id, polls, count(*) AS polls_present, max(n) AS max_bikes, sum(n) / polls AS avg_bikes
FROM (
    SELECT place_uid, polls, unnest(json_keys(mix)) AS bike_type_id,
        try_cast(regexp_extract(unnest(mix -> '$.*'), '^[0-9]+$') AS int) AS n
    FROM (
        SELECT place_uid, try_cast(bike_types AS json) AS mix, count(*) OVER (PARTITION BY place_uid) AS polls
        FROM place_status SEMI JOIN stations USING (place_uid) WHERE json_type(mix) = 'OBJECT'))
WHERE n > 0 GROUP BY 1, 2, 3
