-- uses: admitted
SELECT c.trans_num, cc_num, count(*) AS earlier_frauds, max(f.moment) AS last_fraud_time
FROM admitted c JOIN admitted f USING (cc_num)
WHERE f.is_fraud = 1 AND f.moment < c.moment AND f.moment >= c.moment - INTERVAL 24 HOURS
GROUP BY ALL
