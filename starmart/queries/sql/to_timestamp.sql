-- uses: raw
SELECT source, row_no, trans_date_trans_time AS moment, dob::TIMESTAMP AS born FROM raw
