-- uses: merged_bikes
SELECT * FROM merged_bikes
