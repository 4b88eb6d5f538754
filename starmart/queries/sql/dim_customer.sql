-- uses: cleaned
SELECT row_number() OVER (ORDER BY position) AS customer_id,
       cc_num, "first", "last", gender, dob, job, street, city, state, zip
FROM cleaned
WHERE position IN (SELECT min(position) FROM cleaned GROUP BY cc_num)
