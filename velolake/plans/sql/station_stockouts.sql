-- uses: stations
WITH linked AS (
    SELECT place_uid, snapshot_id, fetched_at, bikes_available_to_rent AS available,
        lag(available) OVER history = 0 AND fetched_at < lag(fetched_at) OVER history + INTERVAL 91 SECONDS
            AS continues,
        lead(available) OVER history > 0 AND lead(fetched_at) OVER history < fetched_at + INTERVAL 91 SECONDS AS refills
    FROM place_status SEMI JOIN stations USING (place_uid) WHERE available IS NOT NULL
    WINDOW history AS (PARTITION BY place_uid ORDER BY fetched_at, snapshot_id))
SELECT place_uid, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS polls, coalesce(bool_or(refills), false) AS refilled
FROM (
    SELECT *, sum((continues IS NOT TRUE)::int) OVER (PARTITION BY place_uid ORDER BY fetched_at,
        snapshot_id) AS stockout
    FROM linked WHERE available = 0)
GROUP BY place_uid, stockout
