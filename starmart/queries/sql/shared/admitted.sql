-- The first timely message of each numbered transaction.
-- uses: messages
SELECT *, trans_date_trans_time AS moment
FROM messages
WHERE trans_num IS NOT NULL
  AND trans_date_trans_time BETWEEN received_at - INTERVAL 24 HOURS
                                AND received_at + INTERVAL 24 HOURS
QUALIFY feed_no = min(feed_no) OVER (PARTITION BY trans_num)
