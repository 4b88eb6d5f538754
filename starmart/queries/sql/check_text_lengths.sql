-- uses: export_findings
SELECT table_name, column_name, 'length' AS rule,
       count(*) FILTER (too_long[column_name]) AS violations
FROM (
    SELECT 'date' AS table_name, unnest(['quarter', 'month_name', 'day_name']) AS column_name
    UNION ALL SELECT 'customer', unnest(['first_name', 'last_name', 'gender', 'job', 'street',
                                         'city', 'state'])
    UNION ALL SELECT 'merchant', unnest(['merchant_name', 'category'])
    UNION ALL SELECT 'transactions', 'transaction_id'
)
LEFT JOIN export_findings USING (table_name)
GROUP BY ALL
