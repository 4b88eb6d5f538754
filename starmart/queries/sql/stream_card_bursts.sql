-- uses: admitted
SELECT cc_num, time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(back) AS window_start,
       count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud_transactions
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM admitted WHERE cc_num IS NOT NULL)
GROUP BY ALL
HAVING count(*) >= 3
