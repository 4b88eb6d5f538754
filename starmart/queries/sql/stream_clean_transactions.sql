-- uses: messages
SELECT * EXCLUDE (cents) FROM messages QUALIFY feed_no = min(feed_no) OVER (PARTITION BY trans_num)
