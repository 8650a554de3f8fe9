-- uses: newest_samples
SELECT * FROM newest_samples
WHERE metric IN ('app_up', 'app_iterations_total', 'app_iteration_failures_total', 'app_build_info')
