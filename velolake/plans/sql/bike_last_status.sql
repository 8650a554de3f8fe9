-- uses: polled_arrivals
SELECT bike_number, * EXCLUDE (bike_number, arrival) FROM polled_arrivals
QUALIFY row_number() OVER (PARTITION BY bike_number ORDER BY fetched_at DESC, arrival) = 1
