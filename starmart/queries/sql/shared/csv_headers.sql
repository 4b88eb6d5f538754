-- The column names of each CSV file.
-- uses: csv_fields
SELECT file_name, CASE WHEN raw_line = '' OR fields IS NULL THEN [] ELSE fields END AS header
FROM csv_fields
WHERE is_header
