-- uses: log_records
SELECT * FROM log_records WHERE service = 'app'
