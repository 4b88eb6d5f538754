-- uses: raw
SELECT source, row_no, 'Q' || quarter(trans_date_trans_time) AS quarter FROM raw
