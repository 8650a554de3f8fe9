SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(value)
