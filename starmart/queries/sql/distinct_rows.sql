-- uses: cleaned
SELECT arg_min(source, position) AS source, arg_min(row_no, position) AS row_no,
       merchant AS merchant_name, category
FROM cleaned
GROUP BY merchant, category
