-- uses: cleaned, dim_customer, dim_merchant
SELECT trans_num, customer_id, merchant_id,
       strftime(trans_date_trans_time, '%Y%m%d')::INT AS date_id,
       strftime(trans_date_trans_time, '%H:%M:%S') AS trans_time,
       amt, is_fraud, merch_lat, merch_long
FROM cleaned t
JOIN dim_customer c ON t.cc_num IS NOT DISTINCT FROM c.cc_num
JOIN dim_merchant m
  ON t.merchant IS NOT DISTINCT FROM m.merchant_name AND t.category IS NOT DISTINCT FROM m.category
