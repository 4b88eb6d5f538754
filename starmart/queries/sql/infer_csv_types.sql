-- uses: csv_cells
SELECT file_name, position::INT AS position, column_name, count(value) AS present_values,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and('bigint' IN forms) THEN 'bigint'
            WHEN bool_and('double' IN forms) THEN 'double'
            WHEN bool_and('date' IN forms) THEN 'date'
            WHEN bool_and('timestamp_ntz' IN forms) THEN 'timestamp_ntz'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS position
    FROM csv_headers
)
LEFT JOIN csv_cells USING (file_name, position)
GROUP BY file_name, position, column_name
