-- uses: sales
SELECT customer_id, count(amt) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
       coalesce(sum(amt), 0)::DECIMAL(30, 2) AS total_amt,
       coalesce(sum(lost), 0)::DECIMAL(30, 2) AS fraud_amt,
       count(DISTINCT merchant_id) AS merchants,
       min(full_date) AS first_date, max(full_date) AS last_date,
       first(category ORDER BY in_category DESC, category) FILTER (category IS NOT NULL)
           AS top_category
FROM wh_customer
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS in_category FROM sales
) USING (customer_id)
GROUP BY customer_id
