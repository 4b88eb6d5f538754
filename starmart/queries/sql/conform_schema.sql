-- uses: fact_transactions
SELECT trans_num AS transaction_id, customer_id::INT AS customer_id,
       merchant_id::INT AS merchant_id, date_id, trans_time AS transaction_time,
       try_cast(amt::VARCHAR AS DECIMAL(20, 2)) AS amt,
       CASE is_fraud WHEN 0 THEN false WHEN 1 THEN true END AS is_fraud,
       try_cast(merch_lat::VARCHAR AS DECIMAL(9, 6)) AS merch_lat,
       try_cast(merch_long::VARCHAR AS DECIMAL(9, 6)) AS merch_long
FROM fact_transactions
