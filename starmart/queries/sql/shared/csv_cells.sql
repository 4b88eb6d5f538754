-- Each present value of the well-shaped lines, with the types whose form it has.
-- uses: csv_data
SELECT *, list_filter([
    CASE WHEN regexp_full_match(value, '-?[0-9]+')
          AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint' END,
    CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'double' END,
    CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
          AND try_cast(value AS DATE) >= DATE '0001-01-01' THEN 'date' END,
    CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
          AND try_cast(value[:10] AS DATE) >= DATE '0001-01-01' THEN 'timestamp_ntz' END,
    'string'], lambda form: form IS NOT NULL) AS forms
FROM (
    SELECT file_name, line_id, header, unnest(header) AS name, unnest(fields) AS value,
           generate_subscripts(header, 1) AS position
    FROM csv_data
    WHERE len(fields) = len(header)
)
WHERE value NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
