SELECT *, distinct_values = total_rows AS is_key
FROM (
    SELECT unnest(['feed_no', 'cc_num', 'trans_num']) AS column_name, count(*) AS total_rows,
           count(*) - unnest([count(feed_no), count(cc_num), count(trans_num)]) AS null_rows,
           unnest([count(DISTINCT feed_no), count(DISTINCT cc_num), count(DISTINCT trans_num)])
               AS distinct_values
    FROM txn_feed
)
