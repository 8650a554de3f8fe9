-- uses: history_neighbours AS neighbours, measured
SELECT bike_number, bike_type_id, count(*) FILTER (used >= 0) AS rides, count(*) FILTER (used < 0) AS recharges,
    coalesce(sum(distance_m) FILTER (used >= 0), 0)::bigint AS ridden_m,
    coalesce(sum(used) FILTER (used >= 0), 0)::bigint AS used_pct, 1000 * used_pct / nullif(ridden_m, 0) AS pct_per_km
FROM (
    SELECT b.bike_number, distance_m,
        coalesce(a.battery_pack_pct, a.pedelec_battery) - coalesce(b.battery_pack_pct, b.pedelec_battery) AS used
    FROM measured WHERE distance_m BETWEEN 60 AND 30000 AND b.fetched_at <= a.fetched_at + INTERVAL 3600 SECONDS)
LEFT JOIN bikes USING (bike_number)
WHERE used IS NOT NULL GROUP BY 1, 2
