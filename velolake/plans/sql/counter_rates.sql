-- uses: series_rates
SELECT metric, instance, labels, eval_time, 60 * rate AS per_minute
FROM series_rates WHERE window_s = 60 AND metric IN ('app_iterations_total', 'app_iteration_failures_total')
