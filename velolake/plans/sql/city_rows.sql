-- uses: polled_cities
SELECT * FROM polled_cities
