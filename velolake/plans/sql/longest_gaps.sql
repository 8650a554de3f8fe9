-- uses: gaps
SELECT * EXCLUDE (expected_interval_s) FROM gaps ORDER BY gap_seconds DESC, gap_end, domain LIMIT 20
