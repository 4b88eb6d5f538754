SELECT decile::INT AS decile, min(amt) AS min_amt, max(amt) AS max_amt, count(*) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(fraud_transactions) OVER (ORDER BY decile DESC)
       / nullif(sum(fraud_transactions) OVER (), 0) AS fraud_caught
FROM (
    SELECT *, 10 * (row_number() OVER (ORDER BY amt, transaction_id) - 1) // count(*) OVER () + 1
              AS decile
    FROM wh_transactions
)
GROUP BY decile
