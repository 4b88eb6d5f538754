WITH RECURSIVE pairs AS (
    SELECT customer_id, merchant_id, bool_or(is_fraud) AS defrauded
    FROM wh_transactions
    WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT customer_id, merchant_id,
           count(*) OVER (PARTITION BY customer_id) AS merchants,
           count(*) OVER (PARTITION BY merchant_id) AS customers,
           CASE WHEN bool_or(defrauded) OVER (PARTITION BY customer_id)
                THEN 1 / (SELECT count(DISTINCT customer_id) FROM pairs WHERE defrauded)
                ELSE 0 END AS base
    FROM pairs
),
steps AS (
    SELECT 1 AS step, merchant_id, customers, sum(base / merchants) AS risk FROM links GROUP BY ALL
    UNION ALL
    SELECT step + 1, merchant_id, customers, sum((0.15 * base + 0.85 * received) / merchants)
    FROM links
    JOIN (
        SELECT step, customer_id, sum(risk / links.customers) AS received
        FROM steps JOIN links USING (merchant_id)
        WHERE step < 10
        GROUP BY ALL
    ) USING (customer_id)
    GROUP BY ALL
)
SELECT merchant_id, customers, risk FROM steps WHERE step = 10
