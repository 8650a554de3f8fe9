-- uses: hourly_trips
SELECT * FROM hourly_trips
