SELECT transaction_id, floor(date_id / 10000)::INT AS year FROM wh_transactions
