-- uses: collector_records
SELECT container, line_no,
    array_to_string([coalesce(record ->> field, '') FOR field IN ['ts', 'level', 'logger', 'event', 'msg', 'error']],
        ' ')
        AS formatted
FROM collector_records WHERE contains(content, 'error')
