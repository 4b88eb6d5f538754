WITH RECURSIVE frauds AS (
    SELECT * FROM wh_transactions
    WHERE is_fraud AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM frauds a JOIN frauds b USING (merchant_id)
),
reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
),
ringed AS (
    SELECT * FROM frauds
    JOIN (SELECT a AS customer_id, min(b) AS ring_id FROM reach GROUP BY a) USING (customer_id)
)
SELECT *
FROM (
    SELECT 'customer' AS member_type, customer_id AS member_id, ring_id FROM ringed
    UNION
    SELECT 'merchant', merchant_id, ring_id FROM ringed
)
JOIN (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_customers,
           count(DISTINCT merchant_id) AS ring_merchants, sum(amt)::DECIMAL(30, 2) AS ring_amt
    FROM ringed
    GROUP BY ring_id
) USING (ring_id)
