-- uses: cleaned, raw_cells, raw_columns
SELECT row_number() OVER (ORDER BY c.position)::INT AS position, column_name, data_type,
       count(value) AS present_values,
       (SELECT count(*) FROM cleaned) - count(value) AS missing_values
FROM raw_columns c
LEFT JOIN (SELECT * FROM raw_cells SEMI JOIN cleaned USING (position)) USING (column_name)
WHERE column_name <> 'row_no'
GROUP BY c.position, column_name, data_type
