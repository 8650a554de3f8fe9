-- uses: collector_records
SELECT container, count(*) AS lines, count(*) - count(record) AS not_json,
    count(record) FILTER (
        list_count(record ->> ['ts', 'level', 'service', 'logger', 'instance', 'env', 'run_id', 'msg']) < 8)
            AS missing_field,
    count(*) FILTER ((record ->> 'level') NOT IN ('debug', 'info', 'warning', 'error')) AS bad_level,
    count(*) FILTER ((record ->> 'env') NOT IN ('dev', 'stg', 'prod')) AS bad_env,
    count(*) FILTER (NOT regexp_full_match(record ->> 'ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3,}Z')) AS bad_ts,
    count(*) FILTER ((record ->> 'level') = 'error' AND (record ->> 'error') IS NULL) AS missing_error,
    count(*) FILTER ((record ->> 'logger') = 'app.lifecycle'
        AND list_count(record ->> ['version', 'commit', 'config_source', 'config_hash']) < 4) AS missing_build
FROM collector_records GROUP BY 1
