-- uses: raw_cells
WITH shares AS (
    SELECT column_name, count(*) FILTER (source = 'txn_test') AS in_test,
           count(*) FILTER (source = 'txn_train') AS in_train,
           in_test / nullif(sum(in_test) OVER (PARTITION BY column_name), 0)
           - in_train / nullif(sum(in_train) OVER (PARTITION BY column_name), 0) AS gap
    FROM raw_cells
    GROUP BY column_name, value
)
SELECT column_name, count(*) FILTER (in_test > 0 AND in_train > 0) AS shared_values,
       count(*) FILTER (in_train = 0) AS test_only, count(*) FILTER (in_test = 0) AS train_only,
       sum(abs(gap)) / 2 AS distance
FROM (
    SELECT unnest(['cc_num', 'merchant', 'category', 'gender', 'city', 'state', 'is_fraud'])
) AS compared(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
