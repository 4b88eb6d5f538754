-- uses: cleaned, on_card, card_velocity, impossible_travel, repeat_charges, fraud_episodes
WITH raised AS (
    SELECT 'card_velocity' AS rule, trans_num FROM card_velocity WHERE count_1h >= 3
    UNION ALL SELECT 'impossible_travel', trans_num FROM impossible_travel
    UNION ALL SELECT 'repeat_charges', trans_num FROM repeat_charges
),
alerted AS (
    SELECT rule, position, cc_num, trans_date_trans_time AS moment, is_fraud
    FROM (FROM raised UNION SELECT 'any_rule', trans_num FROM raised) a
    JOIN cleaned c ON a.trans_num IS NOT DISTINCT FROM c.trans_num
),
caught AS (
    SELECT rule, e.cc_num, last_time, min(moment) AS first_alert
    FROM fraud_episodes e
    JOIN alerted a ON a.cc_num = e.cc_num AND is_fraud = 1 AND moment BETWEEN first_time AND last_time
    GROUP BY ALL
)
SELECT r.rule, count(position) AS alerts, count(*) FILTER (is_fraud = 1) AS true_alerts,
       count(*) FILTER (is_fraud = 0) AS false_alerts,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / (SELECT nullif(count(*), 0) FROM cleaned WHERE is_fraud = 1) AS fraud_recall,
       (SELECT count(*) FROM caught c WHERE c.rule = r.rule) AS episodes_caught,
       (SELECT coalesce(sum(cents), 0)::DECIMAL(30, 2) FROM caught c JOIN on_card o USING (cc_num)
        WHERE c.rule = r.rule AND o.is_fraud = 1 AND o.moment > first_alert AND o.moment <= last_time
       ) AS preventable_amt
FROM (VALUES ('card_velocity'), ('impossible_travel'), ('repeat_charges'), ('any_rule')) r(rule)
LEFT JOIN alerted USING (rule)
GROUP BY r.rule
