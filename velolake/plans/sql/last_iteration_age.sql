-- uses: newest_samples
SELECT instance, labels, ts, epoch(timestamptz '2025-06-03 08:00:00+00') - value AS age_seconds
FROM newest_samples WHERE metric = 'app_last_iteration_timestamp_seconds'
