-- uses: csv_records
SELECT line_id, file_name, raw_line, reason, bad_columns FROM csv_records WHERE reason IS NOT NULL
