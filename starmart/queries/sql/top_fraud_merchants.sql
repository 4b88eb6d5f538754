-- uses: sales
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(lost) DESC, merchant_id)::INT
           AS position,
       merchant_id, merchant_name, count(*) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions, sum(lost)::DECIMAL(30, 2) AS fraud_amt
FROM sales
WHERE category IS NOT NULL
GROUP BY category, merchant_id, merchant_name
HAVING bool_or(is_fraud)
QUALIFY position <= 10
