-- The rows of `neighbours` whose `a` and `b` both have a position, with their distance by Vincenty's inverse method.
WITH RECURSIVE iteration AS (
    SELECT DISTINCT a.lat AS lat1, a.lng AS lng1, b.lat AS lat2, b.lng AS lng2,
        0 AS step, radians(b.lng - a.lng) AS turn, 0::double AS metres
    FROM neighbours
    WHERE abs(a.lat - b.lat) + abs(a.lng - b.lng) > 0
    UNION ALL
    SELECT lat1, lng1, lat2, lng2, step + 1,
        radians(lng2 - lng1) + (1 - c) * f * sin_alpha
            * (sigma + c * sin(sigma) * (m + c * cos(sigma) * (2 * m * m - 1))),
        6378137 * (1 - f) * big_a * (sigma - big_b * sin(sigma) * (m + big_b / 4 * (
            cos(sigma) * (2 * m * m - 1) - big_b / 6 * m * (4 * sin(sigma) ** 2 - 3) * (4 * m * m - 3))))
    FROM (
        SELECT *, 1 - sin_alpha ** 2 AS q, q * (1 / (1 - f) ** 2 - 1) AS usq,
            CASE WHEN q > 0 THEN cos(sigma) - 2 * sin(u1) * sin(u2) / q ELSE 0 END AS m,
            f / 16 * q * (4 + f * (4 - 3 * q)) AS c,
            1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a,
            usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b
        FROM (
            SELECT *, 1 / 298.257223563::double AS f,
                atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
                sqrt((cos(u2) * sin(turn)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ** 2)
                    AS sin_sigma,
                atan2(sin_sigma, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS sigma,
                cos(u1) * cos(u2) * sin(turn) / sin_sigma AS sin_alpha
            FROM iteration WHERE step < 12)))
SELECT neighbours.*, round_even(coalesce(metres, 0), 0)::int AS distance_m
FROM neighbours
LEFT JOIN (SELECT * FROM iteration WHERE step = 12) ON a.lat = lat1 AND a.lng = lng1 AND b.lat = lat2 AND b.lng = lng2
WHERE a.lat + a.lng + b.lat + b.lng IS NOT NULL
