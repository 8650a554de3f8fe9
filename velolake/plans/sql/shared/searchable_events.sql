-- uses: log_records
SELECT container, line_no, service, ts, record ->> 'level' AS level, record ->> 'logger' AS logger, event,
    record ->> 'msg' AS msg, record ->> 'error' AS error
FROM log_records
