SELECT trans_num AS transaction_id, try_cast(customer_id AS INT) AS customer_id,
       try_cast(merchant_id AS INT) AS merchant_id, try_cast(date_id AS INT) AS date_id,
       CASE WHEN regexp_full_match(trans_time, '([01]\d|2[0-3])(:[0-5]\d){2}')
            THEN trans_time END AS transaction_time,
       try_cast(amt::VARCHAR AS DECIMAL(20, 2)) AS amt,
       CASE is_fraud WHEN 0 THEN false WHEN 1 THEN true END AS is_fraud,
       CASE WHEN isfinite(merch_lat) AND abs(merch_lat) < 999.9999995::DOUBLE
            THEN merch_lat::VARCHAR::DECIMAL(9, 6) END AS merch_lat,
       CASE WHEN isfinite(merch_long) AND abs(merch_long) < 999.9999995::DOUBLE
            THEN merch_long::VARCHAR::DECIMAL(9, 6) END AS merch_long
FROM export_transactions
