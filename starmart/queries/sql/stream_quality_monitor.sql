SELECT received_at::DATE AS arrival_date, count(*) AS deliveries,
       count(DISTINCT feed_no) AS messages,
       count(DISTINCT feed_no) FILTER (trans_num IS NOT NULL AND feed_no > first_no) AS resent,
       count(DISTINCT feed_no) FILTER (
           has_null OR isnan(amt) OR isnan(home_lat) OR isnan(home_long)
           OR isnan(merch_lat) OR isnan(merch_long)
       ) AS incomplete,
       count(DISTINCT feed_no) FILTER (received_at > trans_date_trans_time + INTERVAL 24 HOURS)
           AS late,
       count(DISTINCT feed_no) FILTER (received_at < trans_date_trans_time) AS early
FROM (
    SELECT *, min(feed_no) OVER (PARTITION BY trans_num) AS first_no,
           feed_no NOT IN (SELECT feed_no FROM txn_feed WHERE COLUMNS(*) IS NOT NULL) AS has_null
    FROM txn_feed
)
GROUP BY ALL
