-- uses: sales
SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year::INT AS year, quarter, month::INT AS month,
       count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(amt)::DECIMAL(30, 2) AS total_amt, sum(lost)::DECIMAL(30, 2) AS fraud_amt,
       avg(is_fraud::INT) AS fraud_rate
FROM sales
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
