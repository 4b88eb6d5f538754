-- uses: raw
SELECT * EXCLUDE (position, source), strftime(trans_date_trans_time, '%Y%m%d')::INT AS date_id,
       strftime(trans_date_trans_time, '%H:%M:%S') AS trans_time
FROM raw
