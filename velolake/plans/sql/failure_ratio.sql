-- uses: series_rates
SELECT eval_time, sum(rate) FILTER (metric = 'app_iterations_total') AS iteration_rate,
    sum(rate) FILTER (metric = 'app_iteration_failures_total') AS failure_rate,
    failure_rate / nullif(iteration_rate, 0) AS ratio
FROM series_rates WHERE window_s = 300 GROUP BY 1 HAVING iteration_rate IS NOT NULL
