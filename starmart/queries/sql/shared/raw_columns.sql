-- The columns of the first history file, with their positions and types.
-- uses: transaction_types
SELECT place_in_file::INT AS position, column_name, coalesce(data_type, 'bigint') AS data_type
FROM (SELECT row_number() OVER () AS place_in_file, column_name FROM (DESCRIBE txn_test))
LEFT JOIN transaction_types ON name = column_name
