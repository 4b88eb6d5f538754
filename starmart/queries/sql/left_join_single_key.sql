-- uses: cleaned, dim_customer
SELECT x.trans_num, x.cc_num, y.customer_id,
       x."first" AS first_x, x."last" AS last_x, x.gender AS gender_x, x.dob AS dob_x,
       x.job AS job_x, x.street AS street_x, x.city AS city_x, x.state AS state_x, x.zip AS zip_x,
       y."first" AS first_y, y."last" AS last_y, y.gender AS gender_y, y.dob AS dob_y,
       y.job AS job_y, y.street AS street_y, y.city AS city_y, y.state AS state_y, y.zip AS zip_y
FROM cleaned x LEFT JOIN dim_customer y ON x.cc_num IS NOT DISTINCT FROM y.cc_num
