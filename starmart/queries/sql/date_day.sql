-- uses: raw
SELECT source, row_no, day(trans_date_trans_time)::INT AS day FROM raw
