-- uses: on_card
SELECT trans_num, cc_num, lag(trans_num) OVER card AS previous_trans_num,
       6371 * acos(greatest(-1, least(1,
           sin(radians(merch_lat)) * sin(radians(lag(merch_lat) OVER card))
           + cos(radians(merch_lat)) * cos(radians(lag(merch_lat) OVER card))
             * cos(radians(merch_long - lag(merch_long) OVER card))))) AS distance_km,
       (epoch_us(moment) - epoch_us(lag(moment) OVER card)) / 1e6 AS gap_seconds
FROM on_card
WHERE isfinite(merch_lat + merch_long) AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180
WINDOW card AS (PARTITION BY cc_num ORDER BY moment, position)
QUALIFY distance_km >= 100 AND distance_km > 900 * gap_seconds / 3600
