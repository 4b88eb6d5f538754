SELECT *, false AS is_new FROM wh_merchant
UNION ALL
SELECT (SELECT coalesce(max(merchant_id), 0) FROM wh_merchant)
       + row_number() OVER (ORDER BY min(feed_no)), merchant, category, true
FROM txn_feed f
ANTI JOIN wh_merchant m ON m.merchant_name = f.merchant AND m.category = f.category
WHERE length(rtrim(merchant, ' ')) <= 100 AND length(rtrim(category, ' ')) <= 50
GROUP BY merchant, category
