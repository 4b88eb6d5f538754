-- Each warehouse transaction with what its dimensions say about it.
SELECT t.*, CASE WHEN is_fraud THEN amt ELSE 0 END AS lost,
       d.* EXCLUDE (date_id), c.state, c.gender, c.dob, m.merchant_name, m.category
FROM wh_transactions t
LEFT JOIN wh_date d USING (date_id)
LEFT JOIN wh_customer c USING (customer_id)
LEFT JOIN wh_merchant m USING (merchant_id)
