SELECT places.lat AS latitude, places.lng AS longitude, name AS place, count(DISTINCT bike_number) AS bikes
FROM bike_status JOIN places USING (place_uid)
WHERE fetched_at >= timestamptz '2025-06-02 08:00:00+00' GROUP BY ALL
