-- uses: raw
SELECT source, row_no, weekofyear(trans_date_trans_time)::INT AS week FROM raw
