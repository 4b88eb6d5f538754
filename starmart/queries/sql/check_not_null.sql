-- uses: export_findings
SELECT table_name, column_name, 'not_null' AS rule,
       count(*) FILTER (not_null[column_name]) AS violations
FROM (
    SELECT 'date' AS table_name, unnest(['full_date', 'year', 'quarter', 'month', 'month_name',
                                         'week', 'day', 'day_name']) AS column_name
    UNION ALL SELECT 'customer', unnest(['cc_num', 'first_name', 'last_name', 'dob'])
    UNION ALL SELECT 'merchant', unnest(['merchant_name', 'category'])
    UNION ALL SELECT 'transactions', unnest(['transaction_time', 'amt', 'is_fraud'])
)
LEFT JOIN export_findings USING (table_name)
GROUP BY ALL
