-- uses: raw
SELECT source, row_no, monthname(trans_date_trans_time) AS month_name FROM raw
