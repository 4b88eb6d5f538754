-- uses: admitted
WITH uses AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY cc_num ORDER BY moment) + INTERVAL 30 MINUTES
              AS after_pause
    FROM admitted
    WHERE cc_num IS NOT NULL
)
SELECT cc_num, min(moment) AS first_time, max(moment) AS last_time, count(*) AS transactions,
       coalesce(sum(cents), 0)::DECIMAL(30, 2) AS total_amt
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cc_num ORDER BY moment) AS session_no
    FROM uses
)
GROUP BY cc_num, session_no
