WITH used AS (
    UNPIVOT (
        SELECT customer_id AS customer, merchant_id AS merchant, date_id AS date
        FROM export_transactions
    ) ON COLUMNS(*) INTO NAME dimension VALUE member_id
),
members AS (
    SELECT 'customer' AS dimension, customer_id AS member_id FROM export_customer
    UNION ALL SELECT 'merchant', merchant_id FROM export_merchant
    UNION ALL SELECT 'date', date_id FROM export_date
)
SELECT dimension, member_id, 'orphan' AS problem, count(*) AS row_count
FROM used ANTI JOIN members USING (dimension, member_id)
GROUP BY ALL
UNION ALL
SELECT dimension, member_id, 'unused', count(*)
FROM members ANTI JOIN used USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
