-- uses: sales
SELECT CASE WHEN dob <= full_date THEN
           (year(full_date) - year(dob)
            - (strftime(full_date, '%m%d') < strftime(dob, '%m%d'))::INT) // 10 * 10
       END::INT AS age_band,
       gender, count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(amt)::DECIMAL(30, 2) AS total_amt, sum(lost)::DECIMAL(30, 2) AS fraud_amt,
       avg(is_fraud::INT) AS fraud_rate
FROM sales
GROUP BY ALL
