-- Each data line with its values by name, and the reason if it is rejected.
-- uses: csv_data, csv_cells, transaction_types
SELECT line_id, file_name, raw_line, header, cells, bad_columns,
       CASE WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN bad_columns IS NOT NULL THEN 'bad_value' END AS reason
FROM csv_data
LEFT JOIN (
    SELECT line_id, map_from_entries(list((name, value))) AS cells,
           string_agg(name, ',' ORDER BY name) FILTER (data_type NOT IN forms) AS bad_columns
    FROM csv_cells JOIN transaction_types USING (name)
    WHERE position = list_position(header, name)
    GROUP BY line_id
) USING (line_id)
