-- The data lines, each with its file's header.
-- uses: csv_fields, csv_headers
SELECT * FROM csv_fields JOIN csv_headers USING (file_name)
WHERE NOT is_header AND raw_line <> ''
