-- uses: raw
SELECT source, row_no, dayname(trans_date_trans_time) AS day_name FROM raw
