SELECT 'date' AS table_name, 'date_id' AS column_name, 'primary_key' AS rule,
       count(*) - count(DISTINCT date_id) AS violations
FROM export_date
UNION ALL
SELECT 'customer', 'customer_id', 'primary_key', count(*) - count(DISTINCT customer_id)
FROM export_customer
UNION ALL
SELECT 'merchant', 'merchant_id', 'primary_key', count(*) - count(DISTINCT merchant_id)
FROM export_merchant
UNION ALL
SELECT 'transactions', 'transaction_id', 'primary_key', count(*) - count(DISTINCT trans_num)
FROM export_transactions
