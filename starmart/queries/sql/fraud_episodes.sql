-- uses: on_card
WITH frauds AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY cc_num ORDER BY moment) + INTERVAL 24 HOURS
              AS after_pause
    FROM on_card
    WHERE is_fraud = 1
)
SELECT cc_num, episode_no, min(moment) AS first_time, max(moment) AS last_time,
       count(*) AS transactions, count(DISTINCT merchant) AS merchants,
       coalesce(sum(cents), 0)::DECIMAL(30, 2) AS fraud_amt
FROM (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY cc_num ORDER BY moment)
              AS episode_no
    FROM frauds
)
GROUP BY ALL
