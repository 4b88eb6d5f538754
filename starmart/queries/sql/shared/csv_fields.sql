-- Each CSV line with its unquoted fields, which are null if the quoting is broken.
SELECT *,
       line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
       END AS fields
FROM txn_csv_lines
