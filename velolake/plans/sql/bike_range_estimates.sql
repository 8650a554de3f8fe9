-- uses: last_status, range_fits
SELECT bike_number, bike_type_id, fetched_at, coalesce(battery_pack_pct, pedelec_battery) AS level_pct,
    CASE WHEN isfinite(battery_range_km) THEN battery_range_km
        WHEN slope IS NOT NULL THEN greatest(intercept + slope * level_pct, 0) END AS range_km,
    isfinite(battery_range_km) IS NOT TRUE AND slope IS NOT NULL AS is_estimated
FROM last_status LEFT JOIN bikes USING (bike_number) LEFT JOIN range_fits USING (bike_type_id)
WHERE level_pct IS NOT NULL
