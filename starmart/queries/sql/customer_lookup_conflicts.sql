-- uses: left_join_single_key
SELECT * FROM left_join_single_key
WHERE row(first_x, last_x, gender_x, dob_x, job_x, street_x, city_x, state_x, zip_x)
    IS DISTINCT FROM row(first_y, last_y, gender_y, dob_y, job_y, street_y, city_y, state_y, zip_y)
