WITH days AS (
    SELECT full_date, count(amt) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
           coalesce(sum(amt), 0)::DECIMAL(30, 2) AS total_amt,
           coalesce(sum(amt) FILTER (is_fraud), 0)::DECIMAL(30, 2) AS fraud_amt
    FROM wh_date LEFT JOIN wh_transactions USING (date_id)
    GROUP BY full_date
)
SELECT *, sum(fraud_transactions) OVER week / nullif(sum(transactions) OVER week, 0)
          AS fraud_rate_7d,
       sum(fraud_amt) OVER (PARTITION BY year(full_date) ORDER BY full_date)::DECIMAL(30, 2)
          AS fraud_amt_ytd
FROM days
WINDOW week AS (ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING)
