-- All history rows, each with its position in input order.
SELECT row_number() OVER (ORDER BY source = 'txn_train', row_no) - 1 AS position, *
FROM (
    SELECT 'txn_test' AS source, * FROM txn_test
    UNION ALL BY NAME
    SELECT 'txn_train' AS source, * FROM txn_train
)
