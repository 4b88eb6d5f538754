-- uses: raw_cells
WITH contents AS (
    SELECT row_no, trans_num,
           list((column_name, value) ORDER BY column_name) FILTER (column_name <> 'row_no') AS cells
    FROM raw JOIN raw_cells USING (position)
    GROUP BY position, row_no, trans_num
),
sizes AS (
    SELECT 'trans_num' AS key_set, count(*) AS size FROM contents GROUP BY trans_num
    UNION ALL SELECT 'content', count(*) FROM contents GROUP BY cells
    UNION ALL SELECT 'whole_row', count(*) FROM contents GROUP BY cells, row_no
)
SELECT key_set, coalesce(sum(size), 0)::BIGINT AS total_rows, count(size) AS kept_rows,
       coalesce(sum(size - 1), 0)::BIGINT AS removed_rows,
       count(*) FILTER (size > 1) AS repeated_groups, coalesce(max(size), 0) AS largest_group
FROM (SELECT unnest(['trans_num', 'content', 'whole_row']) AS key_set)
LEFT JOIN sizes USING (key_set)
GROUP BY key_set
