-- uses: series_rates
SELECT eval_time, coalesce(try_cast(labels AS json) ->> 'reason', '') AS reason, sum(rate) AS per_second
FROM series_rates WHERE window_s = 300 AND metric = 'app_iteration_failure_reasons_total' GROUP BY 1, 2
