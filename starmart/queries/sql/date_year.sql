-- uses: raw
SELECT source, row_no, year(trans_date_trans_time)::INT AS year FROM raw
