-- uses: sales
SELECT ['state_category', 'state', 'category', 'all'][grouping(state, category) + 1] AS grain,
       state, category, count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(amt)::DECIMAL(30, 2) AS total_amt, sum(lost)::DECIMAL(30, 2) AS fraud_amt,
       count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY CUBE (state, category)
HAVING count(*) > 0
