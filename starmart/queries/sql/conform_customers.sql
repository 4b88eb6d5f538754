SELECT try_cast(customer_id AS INT) AS customer_id, cc_num, "first" AS first_name,
       "last" AS last_name, gender, job,
       CASE WHEN length(dob) = 10 AND dob = try_cast(dob AS DATE)::VARCHAR
            THEN dob::DATE END AS dob,
       street, city, state, try_cast(zip AS INT) AS zip
FROM export_customer
