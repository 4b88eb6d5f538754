-- uses: dim_customer
SELECT cc_num, w.customer_id AS warehouse_id, r.customer_id AS rebuilt_id,
       CASE WHEN r.customer_id IS NULL THEN 'only_warehouse'
            WHEN w.customer_id IS NULL THEN 'only_rebuilt'
            WHEN w.customer_id = r.customer_id THEN 'same_id' ELSE 'renumbered' END AS status
FROM wh_customer w FULL JOIN dim_customer r USING (cc_num)
