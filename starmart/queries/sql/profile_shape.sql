-- uses: clean_transactions, transaction_types
SELECT count(*) AS total_rows, (SELECT count(*) FROM transaction_types)::INT AS total_columns
FROM clean_transactions
