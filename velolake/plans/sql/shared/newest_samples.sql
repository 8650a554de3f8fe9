-- uses: usable_samples
SELECT * FROM usable_samples WHERE ts <= timestamptz '2025-06-03 08:00:00+00'
QUALIFY ts = max(ts) OVER (PARTITION BY metric, instance, labels)
