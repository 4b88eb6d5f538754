-- uses: on_card
SELECT trans_num, cc_num, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       coalesce(sum(cents) OVER last_day, 0)::DECIMAL(30, 2) AS amt_24h
FROM on_card
WINDOW last_hour AS (PARTITION BY cc_num ORDER BY epoch_us(moment) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY cc_num ORDER BY epoch_us(moment) RANGE 86399999999 PRECEDING)
