SELECT * FROM wh_transactions
