-- uses: polled_movements
SELECT * FROM polled_movements
