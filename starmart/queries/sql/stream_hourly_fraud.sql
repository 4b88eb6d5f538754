-- uses: admitted
SELECT date_trunc('hour', moment) AS hour_start, category, count(*) AS transactions,
       count(*) FILTER (is_fraud = 1) AS fraud_transactions,
       coalesce(sum(cents), 0)::DECIMAL(30, 2) AS total_amt
FROM admitted
GROUP BY ALL
