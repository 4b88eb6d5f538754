-- uses: cleaned
SELECT source,
       floor(try(unix_time - floor(epoch(trans_date_trans_time))::BIGINT) / 3600 + 0.5)::BIGINT
           AS offset_hours,
       count(*) AS transactions,
       min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
FROM cleaned
GROUP BY ALL
