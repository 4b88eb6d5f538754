-- uses: load_warehouse, conform_transactions
WITH orphans AS (
    UNPIVOT (
        SELECT DISTINCT transaction_id, amt,
               customer_id AS customer, merchant_id AS merchant, date_id AS date
        FROM conform_transactions JOIN load_warehouse ON row_key = transaction_id
        WHERE outcome = 'foreign_key'
    ) ON customer, merchant, date INTO NAME dimension VALUE member_id
)
SELECT dimension, member_id::BIGINT AS member_id, count(*) AS transactions,
       sum(amt)::DECIMAL(30, 2) AS total_amt, coalesce(outcome, 'absent') AS fault
FROM orphans
LEFT JOIN (SELECT DISTINCT * FROM load_warehouse)
       ON table_name = dimension AND row_key = member_id::VARCHAR
WHERE outcome IS DISTINCT FROM 'loaded'
GROUP BY ALL
