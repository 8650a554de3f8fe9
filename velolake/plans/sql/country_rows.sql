-- uses: polled_countries
SELECT * FROM polled_countries
