-- uses: raw
SELECT * EXCLUDE (position, source, row_no) FROM raw
