-- uses: new_messages
SELECT trans_num,
       (SELECT min(customer_id) FROM wh_customer c WHERE c.cc_num = f.cc_num) AS customer_id,
       (SELECT min(merchant_id) FROM wh_merchant m
        WHERE m.merchant_name = f.merchant AND m.category = f.category) AS merchant_id,
       strftime(trans_date_trans_time, '%Y%m%d')::INT AS date_id,
       strftime(trans_date_trans_time, '%H:%M:%S') AS trans_time,
       amt, is_fraud, merch_lat, merch_long
FROM new_messages f
