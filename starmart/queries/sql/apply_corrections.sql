-- uses: messages
SELECT transaction_id, coalesce(sent_amt, amt) AS amt, coalesce(sent_flag, is_fraud) AS is_fraud,
       coalesce(sent_amt <> t.amt OR sent_flag <> t.is_fraud, false) AS corrected
FROM wh_transactions t
LEFT JOIN (
    SELECT trans_num AS transaction_id,
           arg_max(cents, feed_no) FILTER (cents IS NOT NULL) AS sent_amt,
           arg_max(is_fraud = 1, feed_no) FILTER (is_fraud IN (0, 1)) AS sent_flag
    FROM messages
    GROUP BY trans_num
) USING (transaction_id)
