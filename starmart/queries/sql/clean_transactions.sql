-- uses: cleaned
SELECT trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender, street,
       city, state, zip, home_lat, home_long, city_pop, job, dob, trans_num, unix_time,
       merch_lat, merch_long, is_fraud
FROM cleaned
