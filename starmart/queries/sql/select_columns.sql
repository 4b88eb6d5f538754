-- uses: raw
SELECT cc_num, "first", "last", gender, dob, job, street, city, state, zip FROM raw
