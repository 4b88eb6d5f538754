-- uses: sales, new_messages
SELECT date_trunc('month', full_date)::DATE AS month_start, category, count(*) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       coalesce(sum(amt), 0)::DECIMAL(30, 2) AS total_amt
FROM (
    SELECT full_date, category, is_fraud, amt FROM sales
    UNION ALL
    SELECT trans_date_trans_time::DATE, category, is_fraud = 1, cents FROM new_messages
)
GROUP BY ALL
