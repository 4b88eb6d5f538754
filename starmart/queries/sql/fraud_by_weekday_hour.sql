-- uses: sales
SELECT day_name,
       CASE WHEN regexp_full_match(transaction_time, '([01]\d|2[0-3])(:[0-5]\d){2}')
            THEN transaction_time[:2]::INT END AS hour_of_day,
       count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(amt)::DECIMAL(30, 2) AS total_amt, sum(lost)::DECIMAL(30, 2) AS fraud_amt,
       avg(is_fraud::INT) AS fraud_rate
FROM sales
GROUP BY ALL
