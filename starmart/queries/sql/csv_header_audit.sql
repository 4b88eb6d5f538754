-- uses: csv_data, transaction_types
SELECT file_name,
       (SELECT count(*) FROM csv_data d WHERE d.file_name = h.file_name) AS data_lines,
       len(header)::INT AS header_fields,
       array_to_string(list_sort([n FOR n IN usual IF n NOT IN header]), ',') AS absent_columns,
       array_to_string(
           list_sort(list_distinct([n FOR n IN header IF n NOT IN usual AND n <> ''])), ','
       ) AS unknown_columns,
       places <> list_sort(places) AS reordered
FROM (
    SELECT *, [list_position(header, n) FOR n IN usual IF n IN header] AS places
    FROM (
        SELECT *, (SELECT list(name ORDER BY place) FROM transaction_types) AS usual
        FROM csv_headers
    )
) h
