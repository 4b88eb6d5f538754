-- uses: raw_cells, raw_columns
SELECT c.position, column_name, data_type, count(value) AS present_values,
       (SELECT count(*) FROM raw) - count(value) AS missing_values
FROM raw_columns c LEFT JOIN raw_cells USING (column_name)
GROUP BY c.position, column_name, data_type
