-- The first message of each numbered transaction that the warehouse lacks.
-- uses: messages
SELECT * FROM messages
WHERE trans_num IS NOT NULL AND trans_num NOT IN (SELECT transaction_id FROM wh_transactions)
QUALIFY feed_no = min(feed_no) OVER (PARTITION BY trans_num)
