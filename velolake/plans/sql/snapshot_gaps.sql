-- uses: gaps
SELECT * FROM gaps
