-- uses: cleaned
SELECT * EXCLUDE (position, source, row_no, cents)
FROM cleaned
QUALIFY position = min(position) OVER (PARTITION BY cc_num)
