SELECT transaction_id, customer_id, amt, is_fraud, q1, q3
FROM wh_transactions
JOIN (
    SELECT customer_id, list(amt ORDER BY amt)[(count(*) + 3) // 4] AS q1,
           list(amt ORDER BY amt)[(3 * count(*) + 3) // 4] AS q3
    FROM wh_transactions
    GROUP BY customer_id
    HAVING count(*) >= 10
) USING (customer_id)
WHERE amt > q3 + 3 * (q3 - q1)
