-- uses: on_card
SELECT merchant, count(DISTINCT cc_num) AS cards,
       count(DISTINCT cc_num) FILTER (moment < onset AND moment >= onset - INTERVAL 720 HOURS)
           AS victim_cards,
       victim_cards / cards AS victim_share
FROM (SELECT *, min(moment) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS onset FROM on_card)
WHERE is_fraud = 0 AND merchant IS NOT NULL
GROUP BY merchant
HAVING victim_cards >= 2
