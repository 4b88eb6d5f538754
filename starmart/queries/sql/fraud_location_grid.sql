WITH cells AS (
    SELECT floor(merch_lat)::INT AS lat_cell, floor(merch_long)::INT AS long_cell,
           count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions,
           sum(amt)::DECIMAL(30, 2) AS total_amt,
           coalesce(sum(amt) FILTER (is_fraud), 0)::DECIMAL(30, 2) AS fraud_amt
    FROM wh_transactions
    WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
    GROUP BY ALL
)
SELECT *, (SELECT sum(n.fraud_transactions) / sum(n.transactions) FROM cells n
           WHERE abs(n.lat_cell - c.lat_cell) <= 1 AND abs(n.long_cell - c.long_cell) <= 1)
          AS area_fraud_rate
FROM cells c
