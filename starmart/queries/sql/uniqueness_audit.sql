-- uses: cleaned
SELECT *, distinct_values = total_rows AS is_key
FROM (
    SELECT 'raw' AS stage, 'cc_num' AS column_name, count(*) AS total_rows,
           count(*) - count(cc_num) AS null_rows, count(DISTINCT cc_num) AS distinct_values
    FROM raw
    UNION ALL
    SELECT 'raw', 'trans_num', count(*), count(*) - count(trans_num), count(DISTINCT trans_num)
    FROM raw
    UNION ALL
    SELECT 'cleaned', 'cc_num', count(*), count(*) - count(cc_num), count(DISTINCT cc_num)
    FROM cleaned
    UNION ALL
    SELECT 'cleaned', 'trans_num', count(*), count(*) - count(trans_num), count(DISTINCT trans_num)
    FROM cleaned
)
