-- uses: messages, merge_merchants, upsert_customers
SELECT trans_num AS transaction_id,
       (SELECT min(customer_id) FROM upsert_customers c WHERE c.cc_num = f.cc_num) AS customer_id,
       (SELECT min(merchant_id) FROM merge_merchants m
        WHERE m.merchant_name = f.merchant AND m.category = f.category) AS merchant_id,
       strftime(trans_date_trans_time, '%Y%m%d')::BIGINT AS date_id,
       strftime(trans_date_trans_time, '%H:%M:%S') AS transaction_time,
       cents AS amt, is_fraud = 1 AS is_fraud,
       try_cast(merch_lat::VARCHAR AS DECIMAL(9, 6)) AS merch_lat,
       try_cast(merch_long::VARCHAR AS DECIMAL(9, 6)) AS merch_long
FROM (
    SELECT * FROM messages
    WHERE length(rtrim(trans_num, ' ')) <= 32 AND trans_date_trans_time IS NOT NULL
      AND cents IS NOT NULL AND is_fraud IN (0, 1)
      AND coalesce(isnan(merch_lat) OR abs(merch_lat) < 999.9999995::DOUBLE, true)
      AND coalesce(isnan(merch_long) OR abs(merch_long) < 999.9999995::DOUBLE, true)
      AND trans_num NOT IN (SELECT transaction_id FROM wh_transactions)
    QUALIFY feed_no = min(feed_no) OVER (PARTITION BY trans_num)
) f
