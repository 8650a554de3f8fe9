-- The project's lines, once each. `record` is null unless the content is a JSON object.
SELECT *, try_cast(record ->> 'ts' AS timestamptz) AS ts, record ->> 'event' AS event, record ->> 'run_id' AS run_id
FROM (
    SELECT *, CASE WHEN json_type(try_cast(content AS json)) = 'OBJECT' THEN try_cast(content AS json) END AS record
    FROM (
        SELECT DISTINCT container, line_no, service, domain,
            CASE WHEN json_type(try_cast(line AS json), '$.log') = 'VARCHAR'
                THEN regexp_replace(try_cast(line AS json) ->> 'log', '\n$', '') ELSE line END AS content
        FROM log_lines WHERE project = 'fleet'))
