SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM (
    UNPIVOT (
        SELECT merchant, category, gender, city, state, is_fraud::VARCHAR AS is_fraud FROM txn_feed
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
GROUP BY column_name, value
