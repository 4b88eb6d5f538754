-- uses: cleaned
SELECT strftime(min(trans_date_trans_time), '%Y%m%d')::INT AS first_id,
       strftime(max(trans_date_trans_time), '%Y%m%d')::INT AS last_id
FROM cleaned
