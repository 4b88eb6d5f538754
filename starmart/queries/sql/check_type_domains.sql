-- uses: export_findings
SELECT table_name, column_name, 'type_domain' AS rule,
       count(*) FILTER (type_domain[column_name]) AS violations
FROM (
    SELECT 'date' AS table_name,
           unnest(['date_id', 'full_date', 'year', 'month', 'week', 'day']) AS column_name
    UNION ALL SELECT 'customer', unnest(['customer_id', 'cc_num', 'dob', 'zip'])
    UNION ALL SELECT 'merchant', 'merchant_id'
    UNION ALL SELECT 'transactions', unnest(['customer_id', 'merchant_id', 'date_id',
                                             'transaction_time', 'amt', 'is_fraud', 'merch_lat',
                                             'merch_long'])
)
LEFT JOIN export_findings USING (table_name)
GROUP BY ALL
