-- uses: raw
SELECT source, row_no, strftime(trans_date_trans_time, '%H:%M:%S') AS trans_time FROM raw
