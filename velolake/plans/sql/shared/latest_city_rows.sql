SELECT city_status.*, domain FROM city_status JOIN snapshots USING (snapshot_id)
QUALIFY city_status.fetched_at = max(city_status.fetched_at) OVER (PARTITION BY domain)
UNION ALL
SELECT *, '*' FROM city_status QUALIFY fetched_at = max(fetched_at) OVER ()
