-- uses: cleaned
SELECT row_number() OVER (ORDER BY position) - 1 AS position, trans_num FROM cleaned
