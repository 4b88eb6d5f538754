-- uses: raw_cells, transaction_types
WITH contents AS (
    SELECT raw.source, position, row_no, trans_num,
           map_from_entries(list((column_name, value))) AS cells,
           min(position) OVER (PARTITION BY trans_num) AS kept_position,
           (SELECT list(name ORDER BY name) FROM transaction_types) AS names
    FROM raw JOIN raw_cells USING (position)
    GROUP BY raw.source, position, row_no, trans_num
)
SELECT d.source, d.row_no, d.trans_num, k.source AS kept_source, k.row_no AS kept_row_no,
       array_to_string(
           [n FOR n IN d.names IF d.cells[n] IS DISTINCT FROM k.cells[n]], ','
       ) AS differing_columns
FROM contents d JOIN contents k ON k.position = d.kept_position
WHERE d.position <> k.position
