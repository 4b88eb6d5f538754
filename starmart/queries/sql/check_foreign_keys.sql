-- uses: unmatched_keys
SELECT 'transactions' AS table_name, dimension || '_id' AS column_name, 'foreign_key' AS rule,
       coalesce(sum(row_count) FILTER (problem = 'orphan'), 0)::BIGINT AS violations
FROM (SELECT unnest(['customer', 'merchant', 'date']) AS dimension)
LEFT JOIN unmatched_keys USING (dimension)
GROUP BY dimension
