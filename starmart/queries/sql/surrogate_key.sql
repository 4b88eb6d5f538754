-- uses: dim_customer
SELECT customer_id, cc_num FROM dim_customer
