-- uses: poll_counts
SELECT * FROM poll_counts
