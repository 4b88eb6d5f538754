-- uses: fact_transactions, dim_date
SELECT year, quarter, category, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (is_fraud = 1) AS fraud_transactions,
       sum(try_cast(amt::VARCHAR AS DECIMAL(20, 2)))::DECIMAL(30, 2) AS total_amt
FROM fact_transactions
JOIN dim_customer USING (customer_id)
JOIN dim_merchant USING (merchant_id)
JOIN dim_date USING (date_id)
WHERE length(rtrim(trans_num, ' ')) <= 32
  AND isfinite(amt) AND abs(amt) < 1e18 AND is_fraud IN (0, 1)
  AND coalesce(isnan(merch_lat) OR abs(merch_lat) < 999.9999995::DOUBLE, true)
  AND coalesce(isnan(merch_long) OR abs(merch_long) < 999.9999995::DOUBLE, true)
  AND length(rtrim(merchant_name, ' ')) <= 100 AND length(rtrim(category, ' ')) <= 50
  AND cc_num IS NOT NULL AND dob IS NOT NULL
  AND length(rtrim("first", ' ')) <= 50 AND length(rtrim("last", ' ')) <= 50
  AND (length(rtrim(gender, ' ')) > 1 OR length(rtrim(job, ' ')) > 100
       OR length(rtrim(street, ' ')) > 100 OR length(rtrim(city, ' ')) > 100
       OR length(rtrim(state, ' ')) > 2 OR zip NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
GROUP BY ALL
