-- uses: fact_transactions, dim_date
SELECT nullif(trans_num, '') AS trans_num, customer_id, merchant_id, full_date, trans_time,
       if(isnan(amt), NULL, amt) AS amt, is_fraud, cc_num, nullif("last", '') AS "last", dob,
       nullif(street, '') AS street, nullif(merchant_name, '') AS merchant_name,
       nullif(category, '') AS category
FROM fact_transactions
JOIN dim_customer USING (customer_id)
JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_date USING (date_id)
