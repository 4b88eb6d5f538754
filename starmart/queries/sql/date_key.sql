-- uses: raw
SELECT source, row_no, strftime(trans_date_trans_time, '%Y%m%d')::INT AS date_id FROM raw
