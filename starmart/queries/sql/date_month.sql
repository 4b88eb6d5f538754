-- uses: raw
SELECT source, row_no, month(trans_date_trans_time)::INT AS month FROM raw
