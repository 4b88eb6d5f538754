SELECT * REPLACE (nullif(transaction_id, '') AS transaction_id,
                  nullif(transaction_time, '') AS transaction_time)
FROM wh_transactions
