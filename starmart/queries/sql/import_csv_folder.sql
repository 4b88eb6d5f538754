-- uses: csv_cells
WITH combined AS (
    SELECT line_id FROM csv_data WHERE len(fields) = len(header) AND fields <> header
),
names AS (
    SELECT name, row_number() OVER (ORDER BY min([line_id, place]))::INT AS position
    FROM (
        SELECT line_id, unnest(header) AS name, generate_subscripts(header, 1) AS place
        FROM csv_headers JOIN csv_fields USING (file_name) WHERE is_header
    )
    GROUP BY name
),
cells AS (
    SELECT name, value, CASE
        WHEN bool_and('bigint' IN forms) OVER own THEN 'bigint'
        WHEN bool_and('double' IN forms AND NOT regexp_full_match(value, '-?[0-9]{16,}')) OVER own
            THEN 'double'
        WHEN bool_and('date' IN forms) OVER own THEN 'date'
        WHEN bool_and('timestamp_ntz' IN forms) OVER own THEN 'timestamp_ntz' END AS kind
    FROM csv_cells SEMI JOIN combined USING (line_id)
    WHERE position = list_position(header, name)
    WINDOW own AS (PARTITION BY name)
)
SELECT position, name AS column_name, coalesce(kind, 'string') AS data_type,
       count(value) AS present_values, (SELECT count(*) FROM combined) - count(value) AS missing_values,
       count(DISTINCT CASE kind WHEN 'bigint' THEN try_cast(value AS BIGINT)::VARCHAR
                                WHEN 'double' THEN regexp_replace(
                                    try_cast(value AS DOUBLE)::VARCHAR, '^-0.0$', '0.0')
                                WHEN 'timestamp_ntz' THEN try_cast(value AS TIMESTAMP)::VARCHAR
                                ELSE value END) AS distinct_values
FROM names LEFT JOIN cells USING (name)
GROUP BY position, name, kind
