SELECT bike_type_id, count(*) AS sightings,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT bike_type_id, battery_pack_pct AS x, battery_range_km AS y FROM bike_status JOIN bikes USING (bike_number))
WHERE x IS NOT NULL AND isfinite(y) AND bike_type_id IS NOT NULL GROUP BY 1
