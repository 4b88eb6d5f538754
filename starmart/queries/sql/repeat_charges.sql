-- uses: on_card
SELECT trans_num, cc_num, merchant, amt, lag(trans_num) OVER charge AS previous_trans_num,
       (epoch_us(moment) - epoch_us(lag(moment) OVER charge)) / 1e6 AS gap_seconds
FROM on_card
WHERE merchant IS NOT NULL AND isfinite(amt) AND amt > 0
WINDOW charge AS (PARTITION BY cc_num, merchant, amt ORDER BY moment, position)
QUALIFY gap_seconds <= 300
